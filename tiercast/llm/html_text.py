"""Main text of web pages by tag-path ratios.

Every stretch of text on a page hangs at the end of a path of tags. Body text
repeats a few paths and fills them with long, punctuated sentences; menus,
notices and footers have short scraps. So text length and punctuation are
added up per path, set against the number of stretches, smoothed over the
page, fused, and the paths above a threshold are kept.
"""

from __future__ import annotations

import html
import re
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import slices
from tiercast.session import read_table

#: Attributes of a tag. A tag without an end stops at the next one, so that no text is read over and over.
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^<>])*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})(?:>|(?=<)|\Z)|<[!?][^<>]*>?|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: Tags whose text is never part of the article.
APART = frozenset("nav header footer aside button select menu dialog iframe object head".split())
APART_ALWAYS = -1
ARTICLE = re.compile("/(?:article|main)(?:/|$)")
#: Parts of the page's text proper, as against boxes that hold anything.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
#: The end of a path below what holds the text: its last tag, with the lists or tables around it.
LISTED = re.compile("(?:/(?:ul|ol|dl|li|table|thead|tbody|tfoot|tr))*/[^/]*(?:/a)?$")
SENTENCES = frozenset("p h1 h2 h3 h4 h5 h6 blockquote".split())
#: Tags that their own names never set apart.
UNNAMED = frozenset("html body main article".split())
#: Words in class, id or role that name parts beside the article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|legal"
    r"|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|reply|search|share|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Characters after which a path grows no more: elements nested hundreds of levels deep share one.
LONG_PATH = 4096
#: A new tag of the first kind ends an open one of the second.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """Blocks of text in page order, without what the page sets apart.

    Each has its path of tags, its text with single spaces, and whether most of
    it is links.

    A form or an element with a telling name is set apart unless it holds the
    page's main part or first article (later ones may be comments) or, on a
    page that marks neither, over half of the text: names also describe
    layouts, and some pages are one form. A named word within a sentence stays
    in it. The header of an article holds its title and stays.
    """
    pieces: list[tuple[int, str, int, str, bool]] = []  # block, path of block tags, mark, text, whether in a link
    block, articles, main = 0, 0, []
    # Marks number the main parts and the elements that may be set apart, 0 being the page:
    # the mark around each, the length of its text, whether it stays.
    around, sizes, stays = [0], [0], [True]
    stack: list[tuple[str, str, int]] = [("", "", 0)]  # tag, path of block tags, mark or APART_ALWAYS

    for m in TOKEN.finditer(page):
        text, tag = m[5], m[3]
        if text is not None:
            _, path, mark = stack[-1]
            if mark != APART_ALWAYS:
                pieces.append((block, path, mark, text, any(s[0] == "a" for s in stack[-4:])))
                sizes[mark] += len(text.strip())
            continue
        if tag is None:
            continue  # comments, scripts and declarations leave no gap
        tag = tag.lower()
        if tag == "br" and stack[-1][2] != APART_ALWAYS:
            pieces.append((block, *stack[-1][1:], " ", False))
        if tag in VOID and tag != "hr":
            continue
        if tag not in INLINE:
            block += 1
        if tag == "hr":
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if tag in ENDS_PARAGRAPH and any(s[0] == "p" for s in stack[-4:]):
            while stack[-1][0] in INLINE or stack[-1][0] == "p":
                ended = stack.pop()[0] == "p"
                if ended:
                    break
        elif tag in ENDS and stack[-1][0] in ENDS[tag]:
            stack.pop()
        _, path, mark = stack[-1]
        if tag == "body":
            mark = max(mark, 0)  # the end tag of the head may be left out
        if mark != APART_ALWAYS:
            articles += tag == "article"
            is_main = tag == "main" or tag == "article" and articles == 1
            names = " ".join(next(filter(None, n), "") for n in NAMES.findall(m[4])) if "=" in m[4] and tag not in UNNAMED else ""
            if tag in APART and not (tag == "header" and ARTICLE.search(path)):
                mark = APART_ALWAYS
            elif is_main or tag == "form" or names and ASIDE.search(names):
                around.append(mark)
                sizes.append(0)
                stays.append(is_main)
                mark = len(around) - 1
                if is_main:
                    main.append(mark)
        stack.append((tag, path if tag in INLINE or len(path) > LONG_PATH else f"{path}/{tag}", mark))
    for i in range(len(around) - 1, 0, -1):
        sizes[around[i]] += sizes[i]
    main = [i for i in main if sizes[i]]
    for i in main:
        while i and not (stays[around[i]] and stays[i]):
            stays[i] = True
            i = around[i]
    for i in range(1, len(around)):
        stays[i] = stays[around[i]] and (stays[i] or not main and 2 * sizes[i] > sizes[0])
    blocks = []
    for _, own in groupby(pieces, key=itemgetter(0)):
        own = list(own)
        if any(stays[mark] and text.strip() for _, _, mark, text, _ in own):
            text = " ".join(html.unescape("".join(p[3] for p in own)).split())
            if text:
                linked = sum(len(p[3].strip()) for p in own if p[4])
                blocks.append((own[0][1], text, 2 * linked > sum(len(p[3].strip()) for p in own)))
    return blocks


def _smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian mean over neighbouring blocks."""
    weights = np.array([0.05, 0.25, 0.4, 0.25, 0.05])
    return np.convolve(np.pad(values, 2, mode="edge"), weights, mode="valid")


def main_text(page: str, share: float = 0.1) -> str:
    """The article of a page, blocks joined by an empty line; '' when it has none.

    Headings count with the text they stand over. ``share`` is the part of the
    page's best path that another path must reach to be kept.
    """
    blocks = text_blocks(page)
    if not blocks:
        return ""
    # Links hang at paths of their own. Outside a marked article, they are text only in paragraphs and headings.
    places: dict[tuple[str, bool], int] = {}
    at = np.array([places.setdefault((path, linked), len(places)) for path, _, linked in blocks])
    paths = np.array([f"{path}/a" if linked else path for path, linked in places], dtype=object)
    stretches = np.bincount(at)
    length = np.array([len(text) for _, text, _ in blocks], dtype=float)
    signs = np.array([len(PUNCTUATION.findall(text)) for _, text, _ in blocks], dtype=float)
    fused = np.ones(len(blocks))
    for measure in (length, signs + 1):
        ratio = np.bincount(at, measure) / stretches
        fused *= _smooth(ratio[at])
    score = np.sqrt(np.bincount(at, fused) / stretches)
    is_menu = np.array([p.endswith("/a") and not ARTICLE.search(p) and p.split("/")[-2] not in SENTENCES for p in paths.tolist()])
    kept = (score >= share * score.max()) & (~is_menu | is_menu.all())
    # What shares the article's parent belongs to it: headings, lists of any length and closing lines.
    # Beside an article that stands in the page's body itself, boxes and lists of links may be anything.
    homes = {LISTED.sub("", p) for p in paths[kept].tolist()}
    deep = tuple(f"{h}/" for h in homes if h.count("/") > 2)
    top = next((f"{h}/" for h in homes if h.count("/") <= 2), None)
    belongs = [p.startswith(deep) for p in paths.tolist()]
    is_text = [top is not None and p.startswith(top) and p[len(top):].split("/", 1)[0] in TEXT_TAGS for p in paths.tolist()]
    return "\n\n".join(text for i, (_, text, linked) in zip(at, blocks, strict=True)
                       if kept[i] or belongs[i] or is_text[i] and not linked)


def extract_main_text(page: Column) -> Column:
    """``main_text`` of a column of pages; null and empty pages give ''."""
    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for part in slices(pages) for p in part], pa.string())

    return run(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
