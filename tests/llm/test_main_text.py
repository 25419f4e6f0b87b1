"""Layouts and broken markup that the extraction of main texts has to bear.  All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tickroute.llm.main_text import main_text

LINES = [f"Paragraph {i} of a story that is long enough to be told." for i in range(5)]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
STORY = "\n".join(LINES)


@pytest.mark.parametrize("page", [
    f"<div class='content with-sidebar'>{BODY}</div><div class='main-sidebar'>Aside</div>",
    f"<div class='content-sidebar-wrap'><main>{BODY}</main><div class=sidebar>Aside</div></div>",
    f"<form action='/page'><div id=menu>Home</div>{BODY}<footer>Foot</footer></form>",
    f"<article>{BODY}<form><p>Sign up for our letter</p><label>Address</label></form></article>",
    f"<article><p it's>{BODY}</article>",
    f'<p class="a"">{BODY}',
    f"<article title='a > b' data-x=\"<p>no</p>\"><svg/>{BODY}</article>",
])
def test_layouts(page):
    assert main_text(page) == STORY


@pytest.mark.parametrize("broken", ["<a ", '<a href="', "<script ", "<!", "<div>", "<div><p>", "<p class=class=x ", "</p>", "<p id=' "])
def test_broken_markup_is_read_once(broken):
    start = time.process_time()
    main_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 5
