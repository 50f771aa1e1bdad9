"""Lists and linked text of an article stay; menus, related stories and reader comments go. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from quarry.llm.html_text import bundled_model


def items(count: int, linked: bool = False) -> str:
    return "".join(f'<li><a href="/{i}">Source {i}</a></li>' if linked else f"<li>Item {i} of it</li>" for i in range(count))


def lines(count: int, linked: bool = False) -> str:
    return "".join(f"\nSource {i}" if linked else f"\nItem {i} of it" for i in range(count))


ARTICLES = {
    "plain list": (f"<h1>Head</h1><p>Lead text.</p><ul>{items(5)}</ul><p>End.</p>", f"Head\nLead text.{lines(5)}\nEnd."),
    "long list": (f"<h1>Head</h1><p>Lead text.</p><ul>{items(60)}</ul><p>End.</p>", f"Head\nLead text.{lines(60)}\nEnd."),
    "steps alone": (f"<h1>Head</h1><ol>{items(6)}</ol>", f"Head{lines(6)}"),
    "sources": (f"<h1>Head</h1><p>Lead text.</p><h2>Sources</h2><ul>{items(25, True)}</ul>", f"Head\nLead text.\nSources{lines(25, True)}"),
    "linked heading": ('<h1><a href="/x">Head</a></h1><p>Lead text.</p><h2><a href="/y">Part</a></h2><p>More.</p>', "Head\nLead text.\nPart\nMore."),
    "mostly links": ('<h1>Head</h1><p><a href="/x">A long linked sentence about it.</a></p><p><a href="/y">Another one.</a></p><p>Short.</p>',
                     "Head\nA long linked sentence about it.\nAnother one.\nShort."),
    "table": ("<h1>Head</h1><p>Lead text.</p><table><tr><th>Town</th><td>Tartu</td></tr></table>", "Head\nLead text.\nTown\nTartu"),
    "menu and adverts inside": (f'<h1>Head</h1><nav><ul>{items(4, True)}</ul></nav><p>Lead text.</p><div class="related"><ul>{items(4, True)}</ul>'
                                '</div><div class="ad">Buy</div>', "Head\nLead text."),
}


@pytest.mark.parametrize("holder", ["article", "main"])
@pytest.mark.parametrize("name", ARTICLES)
def test_article_keeps_lists_and_links(name, holder):
    inner, text = ARTICLES[name]
    page = (f'<html><body><header class="site"><nav class="menu"><ul>{items(5, True)}</ul></nav></header><{holder}>{inner}</{holder}>'
            f'<aside class="sidebar"><ul>{items(4, True)}</ul></aside><section class="comments"><ul><li>Nice one</li><li>Bad one</li></ul></section>'
            f"<footer><ul>{items(3, True)}</ul></footer></body></html>")
    assert bundled_model().extract(page) == text
