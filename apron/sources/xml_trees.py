"""XML parsing UDFs for cases where ``from_xml`` is too lenient or paths aren't known up front."""

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from apron.schemas import LONG, TEXT, build_schema

# The path under which ``count_field_values`` reports the total number of items.
ITEM_PATH = ""


def _map_roots(payload: Column, extract: Callable, result_type: DataType) -> Column:
    """Apply ``extract`` to the root element of each payload, returning null for malformed XML."""
    arrow_type = to_arrow_type(result_type)

    def parse(text: str | None):
        try:
            return extract(ElementTree.fromstring(text or ""))
        except ElementTree.ParseError:
            return None

    @F.arrow_udf(result_type)
    def parse_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            (parse(text.as_py()) for text in payloads), arrow_type, size=len(payloads)
        )

    return parse_payloads(payload)


def _iter_leaves(
    element: ElementTree.Element, prefix: str = ""
) -> Iterator[tuple[str, str | None]]:
    last_child_by_tag = {child.tag: child for child in element}
    for tag, child in last_child_by_tag.items():
        if len(child):
            yield from _iter_leaves(child, f"{prefix}{tag}/")
        else:
            yield prefix + tag, child.text


def _child_texts(element: ElementTree.Element) -> dict[str, str | None]:
    return {child.tag: child.text for child in element}


def parse_response_document(payload: Column, schema: StructType) -> Column:
    """Parse a response into a struct with its ``body`` fields and every ``items/item``."""

    def extract_document(root):
        bodies = root.findall("body")
        items = {
            "item": [_child_texts(item) for item in root.iterfind("body/items/item")]
        }
        return {"body": _child_texts(bodies[-1]) | {"items": items} if bodies else None}

    return _map_roots(payload, extract_document, schema)


def parse_items_at_any_depth(payload: Column, item_schema: StructType) -> Column:
    """Parse all item elements into an array of ``item_schema`` structs, in document order."""

    def extract_items(root):
        return [_child_texts(item) for item in root.iter("item")]

    return _map_roots(payload, extract_items, ArrayType(item_schema))


def count_field_values(payload: Column) -> Column:
    """Return an array of a page's item counts (``items``) by field ``path`` and ``text`` value."""

    def count_values(root):
        counts = Counter()
        for item in root.iter("item"):
            counts[ITEM_PATH, None] += 1
            counts.update(_iter_leaves(item))
        return [(path, text, count) for (path, text), count in counts.items()]

    return _map_roots(
        payload, count_values, ArrayType(build_schema(path=TEXT, text=TEXT, items=LONG))
    )


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
