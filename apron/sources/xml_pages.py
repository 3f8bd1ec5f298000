"""XML responses that list their records at ``response/body/items/item``.

Spark's reader is lenient: it ignores the case of tags, keeps markup inside a field and stops where
the root element ends. So it gets only the pages that match a strict grammar of plain responses, in
which none of that can occur. Every other page goes through a conforming parser.
"""

import re
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from apron.functions.columns import prevent_filter_pushdown
from apron.functions.text import blank_to_null, to_integer
from apron.schemas import TEXT, build_schema
from apron.sources.xml_trees import parse_items_at_any_depth, parse_response_document

_OPTIONS = {"ignoreSurroundingSpaces": "false"}
_ENVELOPE_TAGS = ("response", "body", "items", "item")
_PAGINATION_FIELDS = ("numOfRows", "totalCount")

_DECLARATION_PATTERN = (
    r'(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?(?: standalone="yes")?\?>)?'
)
_PLAIN_TEXT_PATTERN = r"(?:[^<>&\x00-\x08\x0B-\x1F￾￿]++|&(?:amp|lt|gt|quot|apos);)*+"
_WHITESPACE_PATTERN = r"[ \t\n]*+"


def _build_simple_response_pattern(item_schema: StructType) -> str:
    """Build a regex that matches well-formed pages that Spark's reader parses correctly."""
    envelope_tags = "|".join(_ENVELOPE_TAGS)
    known_tags = "|".join(
        map(re.escape, [*_ENVELOPE_TAGS, *_PAGINATION_FIELDS, *item_schema.names])
    )
    unknown_tag = rf"(?!(?i:{known_tags})\b)[A-Za-z]\w*+"
    group_ids = count(1)

    def build_leaf() -> str:
        tag = rf"(?!(?:{envelope_tags})\b)(?:{known_tags})\b|{unknown_tag}"
        return rf"<({tag})(?:/>|>{_PLAIN_TEXT_PATTERN}</\{next(group_ids)}>){_WHITESPACE_PATTERN}"

    def build_branch() -> str:
        group_id = next(group_ids)
        return rf"<({unknown_tag})>{_WHITESPACE_PATTERN}(?:{build_leaf()})++</\{group_id}>{_WHITESPACE_PATTERN}"

    def build_element(tag: str, content: str) -> str:
        return f"<{tag}>{_WHITESPACE_PATTERN}{content}</{tag}>{_WHITESPACE_PATTERN}"

    header = f"(?:{build_branch()}|{build_leaf()})*+"
    item = build_element("item", f"(?:{build_leaf()}|{build_branch()})++")
    body = build_element(
        "body", build_element("items", f"(?:{item})++") + f"(?:{build_leaf()})*+"
    )
    return rf"\A{_DECLARATION_PATTERN}{_WHITESPACE_PATTERN}{build_element('response', header + body)}\z"


def _with_parsed_document(pages: DataFrame, item_schema: StructType) -> DataFrame:
    """Add a ``document`` column with the parsed payload, or null if the XML is malformed."""
    items = build_schema(item=ArrayType(item_schema))
    schema = build_schema(
        body=build_schema(items=items, **dict.fromkeys(_PAGINATION_FIELDS, TEXT))
    )
    payload = F.col("payload")
    is_plain = F.col("is_plain")
    fallback = parse_response_document(F.when(~is_plain, payload), schema)
    document = F.when(is_plain, F.from_xml(payload, schema, _OPTIONS)).otherwise(
        fallback
    )
    is_match = prevent_filter_pushdown(
        payload.rlike(_build_simple_response_pattern(item_schema))
    )
    return pages.withColumn("is_plain", is_match).withColumn(
        "document", prevent_filter_pushdown(document)
    )


def parse_xml_pages(pages: DataFrame, item_schema: StructType) -> DataFrame:
    """Parse each page's XML payload into items and pagination metadata.

    Adds ``well_formed``, ``has_body``, the ``items`` array, ``total_count`` and ``expected_pages``.
    The last two are null unless the page reports a valid total and page size.
    """
    total = to_integer("body.totalCount")
    page_size = to_integer("body.numOfRows")
    has_valid_counts = (total >= 0) & (page_size > 0)
    page_count = F.greatest(F.ceil(F.try_divide(total, page_size)), F.lit(1))
    return (
        _with_parsed_document(pages, item_schema)
        .withColumn("body", F.col("document.body"))
        .select(
            *pages.columns,
            F.col("document").isNotNull().alias("well_formed"),
            F.col("body").isNotNull().alias("has_body"),
            F.col("body.items.item").alias("items"),
            F.when(has_valid_counts, total).alias("total_count"),
            F.when(has_valid_counts, page_count).alias("expected_pages"),
        )
    )


def parse_nested_xml_pages(pages: DataFrame, item_schema: StructType) -> DataFrame:
    """Add ``well_formed`` and ``items`` columns for a feed that nests items at any depth."""
    items = parse_items_at_any_depth(F.col("payload"), item_schema)
    parsed = pages.withColumn("items", prevent_filter_pushdown(items))
    return parsed.withColumn("well_formed", F.col("items").isNotNull())


def explode_items(parsed: DataFrame, *page_cols: str) -> DataFrame:
    """Return ``page_cols``, ``item_no`` and the fields of each item; empty tags become null."""
    fields = parsed.schema["items"].dataType.elementType.names
    items = parsed.select(*page_cols, F.posexplode("items").alias("item_no", "item"))
    return items.select(
        *page_cols, "item_no", *[blank_to_null(f"item.{f}").alias(f) for f in fields]
    )


def parse_xml_items(
    pages: DataFrame, item_schema: StructType, any_depth: bool = False
) -> DataFrame:
    """Return the page metadata and string fields of every item on a well-formed page.

    Each field is the untrimmed text of a direct child of the item. If a tag is repeated, the last
    occurrence is used.
    """
    parse = parse_nested_xml_pages if any_depth else parse_xml_pages
    page_cols = [name for name in pages.columns if name != "payload"]
    return explode_items(parse(pages, item_schema), *page_cols)
