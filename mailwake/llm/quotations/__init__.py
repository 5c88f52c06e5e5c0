"""Reconstruct conversation threads from quoted text in emails or posts, without using reply headers."""

from mailwake.llm.quotations.threads import build_conversations, link_replies

__all__ = ["build_conversations", "link_replies"]
