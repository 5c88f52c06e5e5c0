"""Extract visible text from web pages, approximating browser layout."""

from mailwake.llm.html_text.extraction import extract_text

__all__ = ["extract_text"]
