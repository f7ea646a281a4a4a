"""The main text of web pages, found by labelling their text blocks in sequence.

A page is read into leaf blocks: runs of text that no block-level tag divides.
A linear-chain conditional random field labels each block as main text or not,
from the tags, classes and ids around it, its words and its neighbours. It is
trained on the small labelled pages below and decoded by the Viterbi algorithm.

Malformed pages are read as far as possible: unclosed tags end with the page, a
head ends where something begins that cannot stand in it, as HTML has it,
and an unfinished tag or comment hides nothing before it. Null and empty pages
have no text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that stand within a run of text; all others begin a new block.
INLINE = frozenset((
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never shown as text.
HIDDEN = frozenset("head title noscript template iframe object svg select button textarea option".split())
# What a head may hold; anything else, text too, ends it.
IN_HEAD = frozenset("head title base basefont bgsound link meta noframes noscript script style template".split())
# An opening tag of the first kind ends an open tag of the second.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th")}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<title(?:\s[^>]*)?(?<!/)>[^<]*+(?:<(?!/?title[\s/>])[^<]*+)*+</title\s*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

# Labelled pages: blocks below data-main="yes" are main text, those below data-main="no" are not.
LABELLED_PAGES = (
    """<body><nav data-main=no><ul><li><a>Home</a><li><a>World</a><li><a>Sport</a></ul></nav>
    <div class="ad" data-main=no>Buy one, get one free.</div><article data-main=yes><h1>Rain ends a dry summer</h1>
    <p>After nine weeks without rain, the valley saw its first showers on Monday morning.</p><p>Farmers were glad.</p>
    <p>More rain is expected.</article><footer data-main=no>&copy; Valley News. All the news of the valley.</footer>""",
    """<body><header data-main=no><h1>The Daily Page</h1><p>News since 1901</header><div class="cookie-notice"
    data-main=no><p>We use cookies to improve this site. Read our policy.</p></div><main data-main=yes><h2>How bread
    is made</h2><p>Flour, water, salt and time are all it takes.</p><ul><li>Mix the dough and let it rest.</li><li>Bake
    it hot.</li></ul><p>Let it cool.</p></main><aside class="sidebar" data-main=no><h3>Most read</h3><p>Ten ways to
    peel an apple, and why you should care about them.</p></aside><footer data-main=no><p>Contact</p></footer>""",
    """<body><div id="menu" data-main=no><a>Start</a> <a>About us</a></div><div id="content"><div class="post-body"
    data-main=yes><h1>A walk along the river</h1><p>We set out early, while the fog was still on the water.</p>
    <blockquote>Mind the bridge.</blockquote><p>By noon the sun was out.</p></div><div class="comments" data-main=no>
    <h3>Comments</h3><p>What a lovely walk, we did the same one last year with the children.</p><p>Thanks!</p></div>
    </div><div id="footer" data-main=no>Imprint and privacy</div>""",
    """<body><table><tr><td class="nav" data-main=no><a>News</a><td data-main=yes><p>The council met on Tuesday to talk
    about the new school.</p><p>It will open in autumn.</p></table><form data-main=no><p>Sign up for our letter, sent
    every week.</p><label>Mail</label></form><p class="copyright" data-main=no>Copyright 2020</p>""",
    """<body><article data-main=yes><header><h1>Seven stars</h1></header><p>On clear nights seven stars can be seen with
    the naked eye.</p><div class="advert" data-main=no>Telescopes at half price, only today.</div><p>With a glass there
    are hundreds.</p><section class="comments" data-main=no><p>I counted nine of them from my garden.</p></section>
    </article><div class="related" data-main=no><p>Read also: the moon and the tides, explained in full.</p></div>""",
    """<body><div class="banner notice" data-main=no><p>Our shop is closed on Friday.</p></div><div class="article-text"
    data-main=yes><p>Yes.</p><p>The old mill has stood empty for thirty years, and nobody knows who owns it.</p></div>
    <div class="share social" data-main=no><a>Share</a><a>Print</a></div><aside data-main=no><p>Advertisement</p>
    </aside><footer data-main=no><p>All rights reserved. The editors answer for the content of this page.</p></footer>""",
    """<body><nav data-main=no><a>One</a></nav><article data-main=yes><p>Short.</p></article><footer data-main=no>&copy;
    example &middot; A line about the house and its long history.</footer>""",
    """<body><nav data-main=no><a>One</a><a>Two</a></nav><div class="ad" data-main=no>New shoes.</div><article
    data-main=yes><h1>Fog</h1><p>Fog again, it seems, and no end to it for some days.</p></article><footer data-main=no>
    &copy; example &middot; All about the weather.</footer>""",
    """<body><div class="ad" data-main=no>The best offers of the whole season are here.</div><article data-main=yes><h1>One
    line on the sea and the wind</h1><p>One line</p></article><footer data-main=no>&copy; example</footer>""",
    """<body data-main=yes><p>A plain page with nothing but its text, written by hand.</p><p>It ends here.</p>""",
    """<p data-main=yes>Only this line.</p>""",
    """<div data-main=yes>Plain words in a box, with no sign of what they are about</div>""",
)


@dataclass
class Block:
    """A run of text with the features of its place and, on labelled pages, its label."""

    text: str
    features: tuple[str, ...]
    label: int = 0


@dataclass
class _Open:
    tag: str
    marks: tuple[str, ...] = ()
    hidden: bool = False
    label: int = 0
    shared: tuple[str, ...] = field(default=())


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (f"words {min(words.bit_length(), 6)}", f"links {min(2, 3 * linked // max(len(text), 1))}",
            f"ends {text[-1] in '.!?:;\"'}", f"sign {text[0] in '©|»'}")


def leaf_blocks(page: str) -> list[Block]:
    """The page's visible text blocks in order, with character references decoded and white space collapsed."""
    blocks: list[Block] = []
    stack = [_Open("")]
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            top = next(o for o in reversed(stack) if o.tag not in INLINE)
            blocks.append(Block(text, top.shared + _text_features(text, linked), top.label))
        parts.clear()
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        if stack[-1].tag == "head" and not text.isspace():
            _end_head(stack, "")
        if not stack[-1].hidden:
            parts.append(text)
            if stack[-1].tag == "a":
                linked += len(text)

    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            add_text(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if match[2]:
            if any(o.tag == tag for o in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        if stack[-1].hidden and tag not in IN_HEAD:
            _end_head(stack, tag)
        if tag in VOID or match[4].endswith("/") and tag in HIDDEN:
            continue
        while stack[-1].tag in ENDED_BY.get(tag, ()) or stack[-1].tag == "p" and tag not in INLINE:
            stack.pop()
        stack.append(_opened(stack[-1], tag, match[4]))
    if at < len(page):
        add_text(page[at:])
    end_block()
    return blocks


def _end_head(stack: list[_Open], tag: str) -> None:
    """Close an open head, or a title without an end, before text or a tag that cannot stand in it.

    What a noscript element in the head holds stays hidden, but a body ends that as well.
    """
    tags = [o.tag for o in stack]
    if tags[-1] in ("head", "title") or tag == "body" and "head" in tags and "template" not in tags:
        del stack[tags.index("head") if "head" in tags else -1 :]


def _opened(above: _Open, tag: str, attributes: str) -> _Open:
    names = [next(filter(None, m.groups()), "").lower() for m in _NAMES.finditer(attributes)] if attributes else []
    label = {"yes": 1, "no": 0}.get(names[-1] if names else "", above.label)
    marks = tuple(f"name {w}" for name in names if name not in ("yes", "no") for w in _WORD.findall(name))
    new = () if tag in INLINE else (f"in {tag}", *marks)
    shared = above.shared + tuple(m for m in dict.fromkeys(new) if m not in above.shared)
    return _Open(tag, marks, above.hidden or tag in HIDDEN, label, shared)


@dataclass(frozen=True)
class BlockLabeller:
    """Conditional random field with two labels: feature weights for "main text", and label transitions."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [get("any", 0.0) + sum(get(f, 0.0) for f in b.features) for b in blocks]

    def label(self, blocks: list[Block]) -> list[int]:
        """The most probable sequence of labels."""
        (stay_out, enter), (leave, stay_in) = self.moves
        out, inside, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(blocks)):
            if i:
                from_out = (out + stay_out >= inside + leave, out + enter >= inside + stay_in)
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
                back.append(from_out)
            inside += score
        labels = [int(inside > out)] if blocks else []
        for from_out in reversed(back):
            labels.append(0 if from_out[labels[-1]] else 1)
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        """Main blocks joined by empty lines."""
        blocks = leaf_blocks(page or "")
        return "\n\n".join(b.text for b, label in zip(blocks, self.label(blocks), strict=True) if label)


def fit_labeller(pages: tuple[str, ...] = LABELLED_PAGES, steps: int = 300, rate: float = 0.5,
                 decay: float = 0.002) -> BlockLabeller:
    """Maximise the likelihood of the labels, with expectations from the forward-backward recursions."""
    sequences = [leaf_blocks(page) for page in pages]
    weights: Counter[str] = Counter()
    moves = np.zeros((2, 2))
    for _ in range(steps):
        slope: Counter[str] = Counter()
        move_slope = np.zeros((2, 2))
        model = BlockLabeller(weights, moves)
        for blocks in sequences:
            local = np.array([[0.0, s] for s in model.scores(blocks)])
            ahead, behind = local.copy(), np.zeros_like(local)
            for i in range(1, len(blocks)):
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + moves, axis=0)
                behind[-1 - i] = np.logaddexp.reduce(moves + local[-i] + behind[-i], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            for i, block in enumerate(blocks):
                error = block.label - float(np.exp(ahead[i, 1] + behind[i, 1] - total))
                for name in ("any", *block.features):
                    slope[name] += error
                if i:
                    pair = ahead[i - 1][:, None] + moves + local[i] + behind[i] - total
                    move_slope -= np.exp(pair)
                    move_slope[blocks[i - 1].label, block.label] += 1
        for name, value in slope.items():
            weights[name] += rate * (value / len(pages) - decay * weights[name])
        moves += rate * (move_slope / len(pages) - decay * moves)
    return BlockLabeller(dict(weights), tuple(map(tuple, moves.tolist())))


def main_text_column(page: Column, labeller: BlockLabeller) -> Column:
    """Main text of a column of HTML pages; empty where there is none."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(labeller.main_text)

    return extract(page)
