"""Extract text from a DataFrame of HTML pages. Pages are processed independently, so no shuffle is needed."""

import pyarrow as pa
from pyspark.sql import DataFrame

from mailwake.llm.html_text.layout import render
from mailwake.llm.html_text.tree import parse
from mailwake.llm.support.steps import sanitize_text
from mailwake.llm.support.tasks import with_batch_columns


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns from the full ``html``, replacing existing columns of those names.

    Paragraphs are separated by blank lines, list items are marked and indented, and table cells are aligned in columns.
    Menus and footers are visible, so they are included. Malformed markup is repaired rather than rejected, and hidden
    content is excluded at any nesting depth. A null or empty page yields empty text and a null title. All rows are
    preserved, including duplicates, and empty input produces empty output.
    """
    return with_batch_columns(
        pages, _render_pages, "title string, text string", sanitize_text("html")
    )


def _render_pages(sources: pa.Array) -> pa.RecordBatch:
    rendered = [
        {"title": page.title, "text": render(page)}
        for page in map(parse, sources.tolist())
    ]
    return pa.RecordBatch.from_pylist(
        rendered, pa.schema({"title": pa.string(), "text": pa.string()})
    )
