"""Distributed element extraction: one parse per captured page.

``extract_elements`` adds one column per page kind holding the values of that
kind's selectors.  It is a single ``mapInArrow`` stage: Arrow batches of pages
go to the Python workers, each page is parsed once, and the result comes back
as nested Spark structs.  The HTML column is not returned, so nothing after the
parse carries page text through a shuffle.

Filters and column pruning do not pass through ``mapInArrow``; callers select
and filter before calling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pagesift.functions import html as html_module
from pagesift.functions import portions as portions_module
from pagesift.functions.html import Select, parse_html
from pagesift.functions.portions import page_portions

# Ship the helpers with the task closure, so executors need not have this
# package installed or on their path.
cloudpickle.register_pickle_by_value(html_module)
cloudpickle.register_pickle_by_value(portions_module)


def spark_type(sel: Select) -> T.DataType:
    """Spark type of one selector's output (see :class:`Select`)."""
    if sel.exists:
        return T.BooleanType()
    if sel.is_record:
        fields = []
        if sel.text:
            fields.append(T.StructField("text", T.StringType()))
        fields += [T.StructField(a, T.StringType()) for a in sel.attrs]
        fields += [T.StructField(c.name, spark_type(c)) for c in sel.children]
        one = T.StructType(fields)
    else:
        one = T.StringType()
    return one if sel.first else T.ArrayType(one)


def arrow_type(sel: Select) -> pa.DataType:
    """Arrow type matching :func:`spark_type`."""
    if sel.exists:
        return pa.bool_()
    if sel.is_record:
        fields = []
        if sel.text:
            fields.append(pa.field("text", pa.string()))
        fields += [pa.field(a, pa.string()) for a in sel.attrs]
        fields += [pa.field(c.name, arrow_type(c)) for c in sel.children]
        one = pa.struct(fields)
    else:
        one = pa.string()
    return one if sel.first else pa.list_(one)


def doc_type(selectors: Sequence[Select]) -> T.StructType:
    return T.StructType([T.StructField(s.name, spark_type(s)) for s in selectors])


def _doc_arrow_type(selectors: Sequence[Select]) -> pa.StructType:
    return pa.struct([pa.field(s.name, arrow_type(s)) for s in selectors])


def extract_elements(
    df: DataFrame,
    specs: Mapping[str, tuple[Sequence[Select], Sequence[str]]],
    html_col: str = "html",
    kind_col: str | None = "kind",
) -> DataFrame:
    """Parse ``html_col`` once per row and add one struct column per spec.

    ``specs`` maps an output column to ``(selectors, kinds)``: the column is
    filled for rows whose ``kind_col`` is in ``kinds`` (all rows when
    ``kind_col`` is None) and null otherwise.  Rows with null HTML get null
    columns.  All other input columns pass through unchanged; ``html_col`` is
    dropped.
    """
    keep = [f for f in df.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + [T.StructField(name, doc_type(sels)) for name, (sels, _) in specs.items()])
    plan = [(name, tuple(sels), frozenset(kinds), _doc_arrow_type(sels)) for name, (sels, kinds) in specs.items()]
    keep_names = [f.name for f in keep]

    def parse_batches(batches):
        for batch in page_portions(batches, html_col):
            pages = batch.column(html_col).to_pylist()
            kinds = batch.column(kind_col).to_pylist() if kind_col else [None] * len(pages)
            columns = {name: [] for name, *_ in plan}
            for page, kind in zip(pages, kinds):
                doc = None
                for name, sels, wanted, _ in plan:
                    if page is None or (kind_col and kind not in wanted):
                        columns[name].append(None)
                        continue
                    if doc is None:
                        doc = parse_html(page)
                    columns[name].append({s.name: doc.select(s) for s in sels})
            arrays = [batch.column(n) for n in keep_names]
            arrays += [pa.array(columns[name], type=atype) for name, _, _, atype in plan]
            yield pa.RecordBatch.from_arrays(arrays, names=keep_names + [name for name, *_ in plan])

    return df.mapInArrow(parse_batches, out_schema)
