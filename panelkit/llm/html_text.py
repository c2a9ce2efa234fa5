"""Main text of web pages, found by a linear-chain conditional random field.

A page is a chain of leaf blocks, each either main text or not. What a block's ancestors
are called and what its text looks like speak for or against it, and so does the label of
the block before. The weights are fitted on labelled pages, and Viterbi's algorithm finds
the best labels of a whole page at once.

``labelled_pages`` makes such pages from common layouts, so that the extractor works
without a labelled corpus; ``fit`` takes any other. Null and empty pages have no text, and
repeated rows get equal texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import others, quoted
from panelkit.llm.html_blocks import Block, leaf_blocks
from panelkit.session import ship_package

# Words in class, id and role names that say what an element is for. Their weights are learned.
HINTS = (
    "ad ads advert advertisement sponsor promo banner cookie consent notice alert gdpr popup modal menu nav navbar navigation "
    "breadcrumb header masthead footer copyright sidebar aside widget related share social comment comments reply replies "
    "discussion respond form login search subscribe newsletter signup content article post entry story body main text"
).split()
WORDS = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Chain:
    """Weights of block features for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    steps: np.ndarray  # [label before, label]


@lru_cache(maxsize=50_000)
def _path_features(path: tuple[tuple[str, str], ...]) -> tuple[str, ...]:
    found = {f"in {tag}" for tag, _ in path}
    for _, names in path:
        found |= {f"named {w}" for w in WORDS.findall(names) if w in HINTS}
    found.add(f"at {path[-1][0]}" if path else "at top")
    return tuple(sorted(found))


def features(block: Block) -> list[str]:
    """Names of all that holds for a block."""
    text, size = block.text, len(block.text)
    share = min(block.linked / size, 1.0)
    own = ["always", f"words {min(text.count(' ') + 1, 100).bit_length()}", f"linked {round(share * 4)}"]
    own.append("sentence" if text[-1] in ".!?:;\"'”»…" else "no sentence")
    if "©" in text or "all rights reserved" in text.lower():
        own.append("rights")
    return [*_path_features(block.path), *own]


def fit(pages: list[tuple[str, str]], rounds: int = 150, decay: float = 1e-3) -> Chain:
    """Fit a chain to pages given as HTML and main text, whose blocks two newlines join.

    Maximises the likelihood of all labels by gradient steps, over all pages at once.
    """
    chains, labels = [], []
    for html, text in pages:
        main, blocks = set(text.split("\n\n")), leaf_blocks(html)
        if blocks:
            chains.append([features(b) for b in blocks])
            labels.append([int(b.text in main) for b in blocks])
    names = sorted({f for chain in chains for block in chain for f in block})
    place = {f: i for i, f in enumerate(names)}
    n, longest = len(chains), max(map(len, chains))
    x, y, real = np.zeros((n, longest, len(names))), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, chain in enumerate(chains):
        y[i, : len(chain)], real[i, : len(chain)] = labels[i], True
        for t, block in enumerate(chain):
            x[i, t, [place[f] for f in block]] = 1
    both = real[:, 1:]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][both], y[:, 1:][both]), 1)
    flat = x[real]

    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    size = [np.full_like(w, 1e-8), np.full_like(steps, 1e-8)]
    for _ in range(rounds):
        score = np.stack([np.zeros((n, longest)), x @ w], axis=2) * real[..., None]
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            reach = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], reach, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            reach = np.logaddexp.reduce(steps + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], reach, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None])
        pair = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slopes = [flat.T @ (y[real] - main[real]) / n - decay * w, (pairs - pair[both].sum(axis=0)) / n - decay * steps]
        for value, slope, s in zip((w, steps), slopes, size):
            s += slope**2
            value += 0.5 * slope / np.sqrt(s)
    return Chain(dict(zip(names, w.tolist())), steps)


def main_text(html: str | None, chain: Chain) -> str:
    """The blocks that are main text, joined by two newlines."""
    blocks = leaf_blocks(html or "")
    (stay_out, enter), (leave, stay_in) = chain.steps.tolist()
    out = into = 0.0
    came: list[tuple[int, int]] = []
    for i, block in enumerate(blocks):
        own = sum(chain.weights.get(f, 0.0) for f in features(block))
        if i:
            came.append((int(into + leave > out + stay_out), int(into + stay_in > out + enter)))
            out, into = max(out + stay_out, into + leave), max(out + enter, into + stay_in)
        into += own
    label, kept = int(into > out), []
    for i in range(len(blocks) - 1, -1, -1):
        if label:
            kept.append(blocks[i].text)
        label = came[i - 1][label] if i else 0
    return "\n\n".join(reversed(kept))


def _words(pick: random.Random, least: int, most: int) -> str:
    """Made-up words; only their number and punctuation matter."""
    return " ".join("".join(pick.choices("aeinorstlu", k=pick.randint(2, 9))) for _ in range(pick.randint(least, most)))


def labelled_pages(count: int = 300, seed: int = 7) -> list[tuple[str, str]]:
    """Pages of made-up words in common layouts, each with its main text."""
    pick = random.Random(seed)
    chance = lambda p: pick.random() < p
    sentence = lambda least=1, most=40: _words(pick, least, most).capitalize() + pick.choice("....!?")
    named = lambda tag, *names: f'<{tag} {pick.choice(("class", "id"))}="{pick.choice(names)}">'

    def links(least: int, most: int) -> str:
        rows = "".join(f'<li><a href="/{i}">{_words(pick, 1, 4)}</a></li>' for i in range(pick.randint(least, most)))
        return f"<ul>{rows}</ul>"

    def extra(kind: str) -> str:
        """A part of a page that is no main text."""
        plain, note = f"<p>{sentence()}</p>", sentence(2, 30)
        if kind == "menu":
            return pick.choice(("<nav>{}</nav>", named("div", "menu", "navbar", "main-navigation", "nav") + "{}</div>")).format(links(3, 9))
        if kind == "header":
            return pick.choice(("<header>", named("div", "header", "masthead", "site-header"))) + f"<div>{_words(pick, 1, 5)}</div>{plain * chance(0.5)}</div></header>"
        if kind == "footer":
            rights = pick.choice((f"&copy; {_words(pick, 1, 3)} &middot; {note}", note, "All rights reserved."))
            return pick.choice(("<footer>{}</footer>", named("div", "footer", "site-footer", "copyright") + "{}</div>")).format(pick.choice((rights, f"<p>{rights}</p>")))
        if kind == "sidebar":
            inner = f"<h3>{_words(pick, 1, 4)}</h3>" + pick.choice((links(2, 6), plain, plain + links(1, 3)))
            return pick.choice(("<aside>{}</aside>", named("div", "sidebar", "widget", "related", "sidebar-right") + "{}</div>")).format(inner)
        if kind == "notice":
            return named(pick.choice(("div", "section")), "cookie-notice", "cookie-consent", "notice", "gdpr-banner", "alert") + pick.choice((note, plain)) + pick.choice(("", "<button>Ok</button>")) + "</div></section>"
        if kind == "advert":
            return named("div", "ad", "ads", "advert", "advertisement", "sponsor", "promo", "ad-banner") + pick.choice((note, plain, f'<a href="/x">{note}</a>')) + "</div>"
        if kind == "form":
            return named("form", "search", "login", "newsletter", "subscribe-form") + f"<label>{_words(pick, 1, 4)}</label><input><p>{note}</p><button>{_words(pick, 1, 2)}</button></form>"
        item = pick.choice(("li", "div", "article"))
        rows = "".join(f'<{item} class="comment"><b>{_words(pick, 1, 2)}</b>{plain}<p>{sentence()}</p></{item}>' for _ in range(pick.randint(1, 6)))
        return named(pick.choice(("section", "div")), "comments", "discussion", "comment-list", "replies") + f"<h3>{_words(pick, 1, 3)}</h3>{rows}</div></section>"

    pages = []
    for _ in range(count):
        body, blocks = [], []
        for tag in ("h1", *pick.choices(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"), k=pick.randint(1, 14))):
            text = _words(pick, 1, 12) if tag in ("h1", "h2") else sentence(1, pick.choice((6, 40, 120)))
            text = sentence(1, 12) if tag == "h1" and chance(0.5) else text
            cut = text.find(" ") + 1
            shown = f'{text[:cut]}<a href="/y">{text[cut:]}</a>' if cut and chance(0.1) else text
            wrap = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>"}.get(tag, "{}")
            body.append(wrap.format(f"<{tag}>{pick.choice(('', '<b>'))}{shown}</{tag}>"))
            blocks.append(text)
            if chance(0.06):
                body.append(extra(pick.choice(("advert", "form", "notice", "sidebar"))))
        kind = pick.choice(("article", "article", "main", "div", "div", "section", "td", "plain"))
        names = ("content", "article-body", "post", "entry-content", "story", "main", "post-content", "text")
        start = {"article": "<article>", "main": "<main>", "td": "<table><tr><td>", "plain": "<div>"}.get(kind) or named(kind, *names)
        end = {"td": "</td></tr></table>", "plain": "</div>"}.get(kind, f"</{kind}>")
        inside = extra("comments") if chance(0.1) else ""
        before = "".join(extra(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if chance(0.5))
        after = "".join(extra(k) for k in ("comments", "sidebar", "advert", "form", "notice", "menu", "footer") if chance(0.45))
        pages.append((f"<html><head><title>{blocks[0]}</title></head><body>{before}{start}{''.join(body)}{inside}{end}{after}", "\n\n".join(blocks)))
    return pages


@lru_cache(maxsize=1)
def default_chain() -> Chain:
    """The chain fitted to ``labelled_pages``; takes a few seconds once in a process."""
    return fit(labelled_pages())


def extract_text(pages: DataFrame, chain: Chain | None = None, html: str = "html") -> DataFrame:
    """``pages`` without the HTML, with its main text in the column ``text``."""
    ship_package(pages.sparkSession)
    chain = chain or default_chain()

    def text_of(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, chain) for h in column], dtype=object)

    extract = F.pandas_udf(text_of, "string")
    return pages.select(*others(pages, [html, "text"]), extract(quoted(html)).alias("text"))
