"""Reports on delays, traffic and timetables."""
