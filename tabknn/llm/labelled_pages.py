"""Synthetic training pages for the default block classifier: common layouts, labelled by hand.

In a layout template, ``+12`` expands to twelve words of main text and ``~12`` to twelve words of boilerplate. A
``©`` after either placeholder makes the block look like a legal notice.
"""

from __future__ import annotations

import re
from itertools import count

_MENU = "<ul><li><a href=/>~1</a><li><a href=/>~2</a><li><a href=/>~1</a></ul>"
_TEASERS = "<h3>~2</h3><ul><li><a href=/>~9</a><li><a href=/>~18</a> ~2</ul>"
_COMMENTS = (
    "<h3>~2</h3><p><a href=/>~2</a> ~3</p><p>~45</p><p>~1</p><p>~120</p><p>~18</p>"
)
_MIXED_STORY = "<h1>+8</h1><p>+70</p><p>+1</p><p>+3</p><p>+2</p><h2>+3</h2><p>+30 <a href=/>+3</a> +12</p><p>+5</p>"
_PLAIN_STORY = "<h1>+7</h1><p>+48</p><p>+22 <a href=/>+2</a> +35</p><h2>+4</h2><p>+90</p><p>+6</p><p>+19</p><p>+33</p>"
_LINKED_STORY = "<h1>+2</h1><p>+4 <a href=/>+5</a></p><ul><li>+2<li>+1 <a href=/>+3</a><li>+6</ul><p>+400</p>"
_LEGAL_STORY = "<p>+2</p><p>+20©</p><h1>+5©</h1><p>+9©</p><p>+1©</p><p>+15© <a href=/>+9</a></p><p>+31©</p>"
_CITING_STORY = "<h1><a href=/>+5</a></h1><p>+11</p><p><a href=/>+8</a></p><p>+2</p><p><a href=/>+14</a> +1</p>"
_STORIES = _MIXED_STORY, _PLAIN_STORY, _LINKED_STORY, _LEGAL_STORY, _CITING_STORY

_LAYOUTS = (
    # Content inside an article or main element is main text, even if it looks like boilerplate.
    *(
        f"<div class=ad>~9</div><article>{story}</article><div id=comments>{_COMMENTS}</div>"
        for story in _STORIES
    ),
    *(
        f"<header>~25©</header><main>{story}</main><aside>~35</aside><footer>~7©</footer>"
        for story in _STORIES
    ),
    # Semantic markup on both the article and the boilerplate.
    f"<header>~3</header><nav>{_MENU}</nav><article>{_MIXED_STORY}</article><footer>~14</footer>",
    f"<div class=cookie>~38</div><main>{_LINKED_STORY}</main><aside>~60{_TEASERS}</aside><footer>~42</footer>",
    f"<nav>{_MENU}</nav><div class=ad>~11</div><article><h1>+1</h1><p>+1</p></article><footer>~5</footer>",
    f"<article>{_PLAIN_STORY}<div class=ad>~24</div><p>+55</p><section id=comments>{_COMMENTS}</section></article>",
    f"<article><header><h1>+9</h1>~5</header><p>+14</p><form>~20</form><p>+64</p>{_MENU}</article>",
    "<article><p>+36</p><p><a href=/>+6</a></p><p>+28</p></article><div class=related><a href=/>~8</a></div>",
    # Semantic markup on the article only.
    f"<div>~4</div>{_MENU}<div>~32</div><article>{_MIXED_STORY}</article>{_COMMENTS}<div>~9</div>",
    f"<div>~21</div><div id=content>{_PLAIN_STORY}</div><div>~50</div>{_TEASERS}",
    # Semantic markup on the boilerplate only.
    f"<div id=menu>{_MENU}</div><div>{_MIXED_STORY}</div><div class=comments>{_COMMENTS}</div><div id=footer>~7</div>",
    f"<div class=banner>~17</div>{_PLAIN_STORY}<div class=sidebar>~44</div>",
    # No semantic markup: the only signals are word counts, links, headings and stock phrases.
    f"<div>~34©</div>{_MENU}{_PLAIN_STORY}<div>~27©</div><h2>~1</h2>{_MENU}<div>~41©</div>",
    f"{_MENU}<p>~30</p><p>~52</p>{_PLAIN_STORY}<p>~19©</p><p>+44</p><p>+61</p><p>~55©</p><p>~12©</p>",
    f"<p>~16</p>{_PLAIN_STORY}<h2>Comments</h2>{_COMMENTS}<p>~23©</p>",
    f"<div>~2</div>{_MENU}{_PLAIN_STORY}{_MENU}<div>~8</div>",
    f"<table><tr><td>~3<td>~1<tr><td>{_MENU}<td>{_PLAIN_STORY}<td>{_TEASERS}</table><p>~6 <a href=/>~1</a><p>~4",
    f"{_MENU}<p>~5</p>{_MENU}<p>+150</p>{_MENU}<p>~11</p>{_TEASERS}",
    f"{_MENU}<h1>+4</h1><p>+26</p><p><a href=/>~2</a> ~1 <a href=/>~2</a></p><p>~3</p>",
    "<h1>+3</h1><p>+40</p><p>+12</p>",
    "<p>+25</p>",
)


def generate_labelled_pages() -> list[tuple[str, str]]:
    """Return the HTML and main text of each page. Words are numbered so that every block is unique."""
    word_ids = count()

    def expand_placeholder(match: re.Match) -> str:
        return " ".join(
            f"{'main' if match[1] == '+' else 'other'}{next(word_ids)}"
            for _ in range(int(match[2]))
        )

    pages = [re.sub(r"([+~])(\d+)", expand_placeholder, layout) for layout in _LAYOUTS]
    return [(page, " ".join(re.findall(r"main\d+©?", page))) for page in pages]
