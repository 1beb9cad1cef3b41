"""Extract the main text of web pages with boosted trees over their DOM nodes."""

from moundwork.llm.main_text.extraction import extract_main_text, train_extractor
from moundwork.llm.main_text.layouts import composed_pages

__all__ = ["composed_pages", "extract_main_text", "train_extractor"]
