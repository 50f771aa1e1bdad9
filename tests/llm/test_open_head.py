"""Pages that leave out </head>. The pages are made up for the tests."""

from __future__ import annotations

import pytest

from quarry.llm import html_text


@pytest.mark.parametrize("border", ["</head><body>", "<body>", "</head>", "", "<noscript><img src=x></noscript><body>"])
def test_article_after_an_open_head(border):
    page = (f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{border}<nav><a href=/>Home</a></nav>"
            "<article><h1>Head</h1><p>One two three</p></article></html>")
    assert html_text.bundled_model().extract(page) == "Head\nOne two three"


def test_text_ends_the_head():
    page = html_text.Page("<html><head><title>T</title> \n plain words<p>more</p></html>")
    assert [page.tags[e] for e, text, _ in page.runs if "words" in text or "more" in text] == ["html", "p"]
