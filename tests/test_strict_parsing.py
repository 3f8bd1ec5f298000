"""Differential fuzz tests of the XML and JSON parsers against the Python standard library."""

import json
import random
from xml.etree import ElementTree

from apron.schemas import text_schema
from apron.sources.json_pages import parse_json_pages
from apron.sources.xml_pages import parse_xml_pages
from tests.building import make_df, xml_payload

RECORD_SCHEMA = text_schema(["cityCode", "b"])
SIMPLE_CHILDREN = [
    "<cityCode>A</cityCode>",
    "<cityCode/>",
    "<b> &lt;1&amp; </b>",
    "<b> </b>",
    "<b>\n\t인😀</b>",
    "<b></b>",
    "<z><b>deep</b></z>",
    "<z>1</z>",
    "\n ",
]
EDGE_CASE_CHILDREN = [
    "<CITYCODE>A</CITYCODE>",
    "<cityCode><cityCode>I</cityCode></cityCode>",
    '<cityCode a="1">A<b>x</b></cityCode>',
    "<b>1<!-- note -->2&#51;\r\n</b>",
    "<item><b>inner</b></item>",
    "<n:b>unbound</n:b>",
    "<b>\x01</b>",
    "<b>]]></b>",
]


def parse_payloads(spark, parser, payloads):
    return parser(
        make_df(spark, "payload string", [(payload,) for payload in payloads]),
        RECORD_SCHEMA,
    ).collect()


def mutate_text(rng: random.Random, text: str, insertions: list[str]) -> str:
    offset = rng.randrange(len(text) + 1)
    return text[:offset] + rng.choice(insertions) + text[offset + rng.randrange(3) :]


def parse_xml_reference(payload: str) -> list | None:
    try:
        items = ElementTree.fromstring(payload).findall("body/items/item")
    except ElementTree.ParseError:
        return None
    return [
        tuple(map({child.tag: child.text for child in item}.get, RECORD_SCHEMA.names))
        for item in items
    ]


def parse_json_reference(payload: str) -> list | None:
    try:
        document = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return None
    data = document.get("data") if isinstance(document, dict) else None
    if not isinstance(data, list):
        return None
    return [
        tuple(map((x if isinstance(x, dict) else {}).get, RECORD_SCHEMA.names))
        for x in data
    ]


def test_xml_parser_matches_element_tree(spark):
    rng = random.Random(0)

    def random_payload(children: list[str]) -> str:
        items = ("".join(rng.choices(children, k=rng.randrange(5))) for _ in range(2))
        return xml_payload(*(f"<item>{item}</item>" for item in items))

    valid = xml_payload("<item><b>good</b></item>")
    payloads = [
        valid + valid,
        valid + "junk</response>",
        valid.replace("item>", "ITEM>"),
    ]
    payloads += [
        valid.replace("<items>", f"<items><item>{child}</item>")
        for child in EDGE_CASE_CHILDREN
    ]
    payloads += [random_payload(SIMPLE_CHILDREN) for _ in range(400)]
    payloads += [
        random_payload(SIMPLE_CHILDREN + EDGE_CASE_CHILDREN) for _ in range(200)
    ]
    payloads += [
        mutate_text(rng, random_payload(SIMPLE_CHILDREN), ["", *"<>/& B"])
        for _ in range(600)
    ]
    for row in parse_payloads(spark, parse_xml_pages, payloads):
        items = [tuple(text or None for text in item) for item in row["items"] or []]
        assert (items if row.well_formed else None) == parse_xml_reference(
            row.payload
        ), row.payload


def test_json_parser_matches_json_module(spark):
    rng = random.Random(0)
    valid = '{"data":[{"cityCode":-0,"b":"x"},{"cityCode":930.50,"b":-0.0},{"b":1E3},{"b":-7}]}'
    payloads = [
        valid,
        valid + ',{"x":1}',
        valid + "] <html>",
        valid + ',{"seal":"0"}] x',
        f" {valid}\n",
    ]
    payloads += [mutate_text(rng, valid, ["", *',:"]}0- ']) for _ in range(1000)]
    for row in parse_payloads(spark, parse_json_pages, payloads):
        records = row.records and [
            tuple(record or (None, None)) for record in row.records
        ]
        assert records == parse_json_reference(row.payload), row.payload
