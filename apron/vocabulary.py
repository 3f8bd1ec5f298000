"""Constants for the names, codes and labels used in the airport feeds."""

# The three hubs as spelled in the raw flight table and in the landing job filters, respectively.
HUBS = ("인천", "서울/김포", "제주")
LANDING_HUBS = ("김포", "인천", "제주")

# Maps alternative place names to the canonical spelling used in the directory.
PLACE_ALIASES = {"김포": "서울/김포"}

# Weather station IDs for Gimpo, Incheon and Jeju.
HUB_STATIONS = (110, 113, 182)

# Incheon's parking feed sends only raw counts and omits the airport name.
INCHEON_AIRPORT = "인천국제공항"
INCHEON_SITE = "INT"

# Parking congestion labels.
FREE, BUSY, FULL = "원활", "혼잡", "만차"

# Flight direction codes and the status remark for a cancelled flight.
DEPARTURE, ARRIVAL = "O", "I"
CANCELLED = "결항"

# Sentinel string that some loads wrote instead of null.
MISSING_TEXT = "nan"

LOCAL_ZONE = "Asia/Seoul"
LONG_DELAY_MINUTES = 30
LOOKBACK_MINUTES = 30
