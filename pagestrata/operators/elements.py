"""Flatten HTML pages into arrays of elements, and build SQL expressions to traverse them.

:func:`flatten_pages` replaces the ``html`` column with ``pieces``, the page's trimmed non-empty runs
of text, and with one array per requested group of elements, all in document order. An element has:

* the requested attributes, its ``tag`` if the group has several, and optionally its ``depth``, which
  is 1 unless it is nested in another element of the same group;
* ``<group>_from`` and ``<group>_count``, the offset and count of its descendants in ``pieces`` and in each
  group listed in ``holds``; ``<group>_from`` is also the index of the first such element after its start tag;
* ``in_<group>``, the index of its nearest ancestor in each group listed in ``within``, or null if none.

An end tag closes the nearest open element with the same name and everything opened inside it. Unmatched end
tags are ignored, and elements still open at the end of the page are closed there. Comments, scripts and
styles are skipped. All operations are row-local, so extraction never shuffles a page.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from pagestrata.operators import markup
from pagestrata.operators.markup import ElementSelector
from pagestrata.operators.partitions import repartition_small_input
from pagestrata.sqltext import quote

# Pickle the markup module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_PAGES_PER_CHUNK = 500
_CLASS_SEPARATOR = quote(r"\s+")


def flatten_pages(pages: DataFrame, /, **selectors: ElementSelector) -> DataFrame:
    """Replace the ``html`` column with ``pieces`` and one array per selector; other columns pass through."""
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    schema = StructType(
        [
            *passthrough_fields,
            StructField("pieces", ArrayType(StringType())),
            *(
                StructField(name, ArrayType(_element_schema(selector)))
                for name, selector in selectors.items()
            ),
        ]
    )
    column_names = schema.names

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_CHUNK):
                chunk = batch.slice(offset, _PAGES_PER_CHUNK)
                html_bytes = chunk["html"].cast(pa.binary()).to_pylist()
                flattened = markup.flatten(
                    [page and page.decode(errors="replace") for page in html_bytes],
                    selectors,
                )
                yield pa.record_batch(
                    [*chunk.drop_columns("html").columns, *flattened], column_names
                )

    return repartition_small_input(pages).mapInArrow(flatten_batches, schema)


def page_key_columns(pages: DataFrame) -> list[str]:
    """Return the columns that identify a page in extraction results: all except ``html``."""
    return [name for name in pages.columns if name != "html"]


def inside(element: str, group: str) -> str:
    """Return a SQL expression for the array of the element's descendants in ``group``."""
    return f"slice({group}, {element}.{group}_from + 1, {element}.{group}_count)"


def spaced_text(element: str) -> str:
    """Return a SQL expression that joins the element's text pieces with single spaces."""
    return f"array_join({inside(element, 'pieces')}, ' ')"


def tight_text(element: str) -> str:
    """Return a SQL expression that concatenates the element's text pieces without a separator."""
    return f"array_join({inside(element, 'pieces')}, '')"


def has_class(element: str, class_name: str) -> str:
    """Return a SQL predicate that checks whether the element has the CSS class ``class_name``."""
    return f"array_contains(split({element}.class, {_CLASS_SEPARATOR}), {quote(class_name)})"


def _element_schema(selector: ElementSelector) -> StructType:
    fields = [StructField("tag", StringType())] if len(selector.tags) > 1 else []
    fields += [StructField("depth", IntegerType())] if selector.depth else []
    fields += [StructField(name, StringType()) for name in selector.attributes]
    index_names = [
        f"{name}_{suffix}"
        for name in ("pieces", *selector.holds)
        for suffix in ("from", "count")
    ]
    index_names += [f"in_{name}" for name in selector.within]
    return StructType(
        fields + [StructField(name, IntegerType()) for name in index_names]
    )
