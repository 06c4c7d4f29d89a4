"""The main text of web pages, without menus, adverts, notices, forms and comments.

A page becomes a flat list of text blocks.  Each is described by its number of
words and share of linked words, by the same of its neighbours, and by what kind
of element holds it.  A decision tree, trained on a small labelled table, tells
which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefence.llm.token_counts import words_of

# Elements whose text is never shown as text of the page.
_SILENT = "script|style|noscript|template|svg|math|iframe|object|select|textarea|title|canvas|audio|video"
_TOKEN = re.compile(
    rf"""<!--(?:>|.*?(?:-->|\Z))|<(?P<silent>{_SILENT})\b(?:[^>"']|"[^"]*"|'[^']*')*+(?<!/)>.*?(?:</(?P=silent)\b[^>]*(?:>|\Z)|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[/!?a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
# These stay within a block; all other elements begin and end one.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
# Words in the class, id or role of an element that say that it holds no article.
_CUES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices notification pager pagination popup privacy promo promotion recommended related replies
    reply search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A block's words and how many of them are linked, and whether an article or something beside it holds them."""

    words: int
    linked: int
    in_article: bool = False
    in_aside: bool = False
    text: str = ""


@dataclass(frozen=True)
class _Element:
    name: str = ""
    in_article: bool = False
    in_aside: bool = False


def _says_aside(attributes: str, in_article: bool) -> bool:
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            # "with-sidebar" speaks of the page, and an article's header holds its title.
            if words and words[0] not in ("with", "has", "no") and any(
                    word in _CUES and not (word == "header" and (in_article or len(words) > 1)) for word in words):
                return True
    return False


def _enter(name: str, attributes: str, outer: _Element) -> _Element:
    in_article = outer.in_article or name in ("article", "main")
    aside = name in _ASIDE and not (name == "header" and outer.in_article) and not (name == "form" and outer.name == "body")
    if not aside and "=" in attributes and name not in ("html", "body"):
        aside = _says_aside(attributes, in_article)
    return _Element(name, in_article, name != "main" and (outer.in_aside or aside))


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, with references decoded and white space made single."""
    blocks: list[Block] = []
    stack, open_names = [_Element()], Counter()
    parts: list[str] = []
    links: list[str] = []
    in_link = False

    def finish() -> None:
        words = words_of(html.unescape("".join(parts)))
        if words:
            linked = len(words_of(html.unescape(" ".join(links)))) if links else 0
            blocks.append(Block(len(words), min(linked, len(words)), stack[-1].in_article, stack[-1].in_aside, " ".join(words)))
        parts.clear()
        links.clear()

    def take(text: str) -> None:
        parts.append(text)
        if in_link:
            links.append(text)

    def leave(name: str) -> None:
        while open_names[name]:
            element = stack.pop()
            open_names[element.name] -= 1
            if element.name == name:
                break

    at = 0
    for token in _TOKEN.finditer(page):
        take(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "a":
            in_link = not token["close"]
        elif name == "br":
            take(" ")
        if not name or name in _INLINE:
            continue
        finish()
        if token["close"]:
            leave(name)
        elif name not in _VOID:
            # A paragraph or list item without an end tag ends where the next element begins.
            if stack[-1].name == "p" or stack[-1].name == name == "li":
                leave(stack[-1].name)
            stack.append(_enter(name, token["more"], stack[-1]))
            open_names[name] += 1
    take(page[at:])
    finish()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: where it stands, and words and link share of the block before, itself and the next."""
    places = np.array([(b.in_aside, b.in_article) for b in blocks], dtype=float).reshape(-1, 2)
    sizes = np.array([(b.words, b.linked / b.words) for b in blocks]).reshape(-1, 2)
    # Text beside an article differs from text on a page without one.
    elsewhere = (places[:, 1:] == 0) & places[:, 1:].any()
    padded = np.pad(sizes, ((1, 1), (0, 0)))
    return np.hstack([places, elsewhere, padded[:-2], sizes, padded[2:]])


# Made-up pages, a line for each block: whether it belongs to the article, its words, how many are linked,
# and what holds it (an article, something aside, or neither).
LABELLED_PAGES = """
no 1 1 aside, no 1 1 aside, no 2 2 aside, no 12 0 aside, yes 7 0 article, yes 60 0 article, yes 1 0 article, yes 25 3 article, no 9 1 aside
no 3 3 aside, no 40 2 aside, yes 9 0 article, yes 2 0 article, yes 3 3 article, yes 110 4 article, no 55 0 aside, no 30 0 aside, no 80 0 aside
yes 1 0 article, no 6 0 aside
no 14 0 neither, yes 5 0 article, yes 33 0 article, yes 8 8 article, yes 45 1 article, no 25 0 neither, no 70 2 neither, no 4 0 neither
no 60 0 neither, no 2 2 neither, yes 1 0 article, yes 3 0 article, yes 4 4 article, no 18 0 neither
no 1 1 neither, no 1 1 neither, no 2 2 neither, no 1 1 neither, yes 6 0 neither, yes 48 0 neither, yes 75 2 neither, yes 31 0 neither, no 5 1 neither, no 3 3 neither
no 2 2 neither, no 3 3 neither, yes 8 0 neither, yes 22 1 neither, yes 4 0 neither, yes 90 5 neither, yes 40 0 neither, no 6 6 neither, no 5 5 neither, no 7 7 neither, no 8 2 neither
no 4 4 neither, no 2 0 neither, no 3 3 neither, no 2 2 neither, yes 10 0 neither, yes 130 3 neither, yes 28 0 neither, yes 19 0 neither, no 4 0 neither, no 2 2 neither
yes 7 0 neither, yes 85 0 neither, yes 64 1 neither, yes 12 0 neither, yes 52 0 neither
no 9 9 neither, no 7 7 neither, no 12 12 neither, no 10 10 neither, no 3 0 neither, no 2 2 neither
no 1 1 neither, no 1 1 neither, no 20 18 neither, yes 35 0 neither, yes 50 0 neither, no 25 22 neither, no 30 28 neither
no 5 0 aside, no 90 0 aside, no 1 1 aside, yes 9 0 neither, yes 44 0 neither, yes 3 0 neither, yes 58 2 neither, no 33 0 aside, no 62 0 aside
"""


def labelled_blocks() -> list[tuple[float, np.ndarray]]:
    """Label and features of every block of the made-up pages."""
    rows = []
    for page in LABELLED_PAGES.split("\n"):
        lines = [line.split() for line in page.split(",") if line.strip()]
        blocks = [Block(int(words), int(linked), place == "article", place == "aside") for _, words, linked, place in lines]
        rows += [(float(line[0] == "yes"), features) for line, features in zip(lines, block_features(blocks))]
    return rows


# A leaf is a verdict; any other node is (feature, threshold, branch up to it, branch above it).
Tree = bool | tuple[int, float, "Tree", "Tree"]


def learn_tree(spark: SparkSession) -> Tree:
    """A decision tree that tells blocks of the article from others, learned from the made-up pages."""
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    table = spark.createDataFrame([(label, Vectors.dense(features)) for label, features in labelled_blocks()], schema)
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(table.coalesce(1))

    def read(node) -> Tree:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


def belongs(tree: Tree, features: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row of features."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    feature, threshold, left, right = tree
    return np.where(features[:, feature] <= threshold, belongs(left, features), belongs(right, features))


def extract_main_text(spark: SparkSession, page: Column | str) -> Column:
    """The text of the article of each page, a line for each block; empty for NULL and for a page without one."""
    tree = learn_tree(spark)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        found = []
        for value in pages:
            blocks = text_blocks(value.as_py() or "")
            keep = belongs(tree, block_features(blocks)) if blocks else ()
            found.append("\n".join(block.text for block, kept in zip(blocks, keep) if kept))
        return pa.array(found, pa.string())

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return (pages.select("page_id", "url", extract_main_text(spark, "html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
