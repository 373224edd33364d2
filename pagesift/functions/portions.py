"""Arrow batches of pages in portions that a Python worker can hold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Pages and bytes of HTML that a worker holds as Python objects at a time.
PORTION_PAGES = 128
PORTION_BYTES = 4 * 1024 * 1024


def page_portions(batches: Iterable[pa.RecordBatch], html_col: str = "html") -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a worker's memory depends neither on
    the size of the table nor on the session's batch size.  A larger page stands alone."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.binary_length(batch.column(html_col)).to_pylist()):
            if row > start and (row - start >= PORTION_PAGES or size + (length or 0) > PORTION_BYTES):
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        yield batch.slice(start)
