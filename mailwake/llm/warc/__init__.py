"""Read and write WARC (ISO 28500) web archives, and assemble their records into one row per capture."""

from mailwake.llm.warc.captures import assemble_captures, mark_revisits, read_captures
from mailwake.llm.warc.files import RECORD, read_archives, write_archives

__all__ = [
    "RECORD",
    "assemble_captures",
    "mark_revisits",
    "read_archives",
    "read_captures",
    "write_archives",
]
