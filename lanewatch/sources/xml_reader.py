"""Arrow UDFs for strict XML parsing. This is the only Python code that runs per feed row.

``from_xml`` cannot validate a pull, because it accepts text after the root element. It also finds
records at only one fixed depth, and drops leaves when a block is repeated.
Every parser in this module returns null for a document that is not well-formed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Records use far more memory as Python objects than as XML. To limit memory use, they are flushed
# after this many bytes of XML, regardless of Spark's batch size.
CHUNK_BYTES = 2**20


def _build_tag_tree(schema: StructType) -> dict:
    """Convert a schema to nested dictionaries keyed by tag name, with ``None`` for each leaf."""
    return {
        field.name: (
            _build_tag_tree(field.dataType)
            if isinstance(field.dataType, StructType)
            else None
        )
        for field in schema
    }


def _read_last_values(element: Element, tags: dict, record: dict) -> dict:
    for child in element:
        tag = child.tag
        if tag not in tags:
            continue
        if tags[tag]:
            _read_last_values(child, tags[tag], record.setdefault(tag, {}))
        elif len(child) == 0:
            record[tag] = child.text or ""
    return record


def _read_first_values(element: Element, tags: dict, record: dict) -> dict:
    for child in element:
        tag = child.tag
        if tag in tags and tag not in record:
            record[tag] = (
                _read_first_values(child, tags[tag], {})
                if tags[tag]
                else child.text or ""
            )
    return record


def _flatten_leaves(record: Element) -> list[tuple[str, str]]:
    leaves = {}
    stack = [(child.tag, child) for child in reversed(record)]
    while stack:
        path, element = stack.pop()
        if len(element) == 0:
            leaves[path] = element.text or ""
        else:
            stack += [(f"{path}.{child.tag}", child) for child in reversed(element)]
    return list(leaves.items())


def _parse_root(document: bytes) -> Element:
    """Parse a document, preserving tag names. The faster parser would rename namespaced tags."""
    if b"xmlns" not in document:
        with suppress(ParseError):
            return fromstring(document, XMLParser(encoding="utf-8"))
    builder = TreeBuilder()
    parser = ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.ExternalEntityRefHandler = lambda *_: False
    parser.Parse(document, True)
    return builder.close()


def _chunk_documents(documents: pa.Array) -> Iterator[list[bytes]]:
    """Yield documents in chunks that end on reaching :data:`CHUNK_BYTES`. Nulls become empty."""
    chunk, chunk_size = [], 0
    for document in documents:
        chunk.append(document.as_py() or b"")
        chunk_size += len(chunk[-1])
        if chunk_size >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _parse(
    column: str, extract_fn: Callable[[Element], object], return_type: DataType
) -> Column:
    arrow_type = to_arrow_type(return_type)

    def parse_document(document: bytes) -> object:
        try:
            return extract_fn(_parse_root(document))
        except ExpatError:
            return None

    @arrow_udf(return_type)
    def parse_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            for chunk in _chunk_documents(documents):
                yield pa.array(
                    [parse_document(document) for document in chunk], arrow_type
                )

    # The UDF is deterministic, but is marked otherwise so filter pushdown cannot evaluate it twice.
    return parse_xml.asNondeterministic()(col(column).cast("binary"))


def is_well_formed(column: str) -> Column:
    """Return whether the text is exactly one well-formed XML document."""
    return _parse(column, lambda root: root.tag, StringType()).isNotNull()


def xml_records(
    column: str, tag: str, schema: StructType, first_wins: bool = False
) -> Column:
    """Parse every ``tag`` element at any depth below the root with ``schema``, in document order.

    Text is not trimmed. An empty leaf is an empty string and a missing leaf is null. Attributes and
    unknown tags are ignored. Repeated tags keep the last leaf value, or the first element if
    ``first_wins`` is set.
    """
    tags = _build_tag_tree(schema)
    read_values = _read_first_values if first_wins else _read_last_values

    def read_records(root: Element) -> list[dict]:
        return [
            read_values(element, tags, {})
            for element in root.iter(tag)
            if element is not root
        ]

    return _parse(column, read_records, ArrayType(schema))


def xml_root_record(column: str, schema: StructType) -> Column:
    """Parse the root element as one record, following the rules of :func:`xml_records`."""
    tags = _build_tag_tree(schema)
    return _parse(column, lambda root: _read_last_values(root, tags, {}), schema)


def xml_leaves(column: str, tag: str) -> Column:
    """Return a map of dotted leaf path to text for every ``tag`` element below the root."""

    def read_leaves(root: Element) -> list[list[tuple[str, str]]]:
        return [
            _flatten_leaves(element)
            for element in root.iter(tag)
            if element is not root
        ]

    return _parse(column, read_leaves, ArrayType(MapType(StringType(), StringType())))
