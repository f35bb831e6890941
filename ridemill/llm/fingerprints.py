"""Merkle-tree fingerprints: equal roots mean equal texts, and differing branches lead to the edits.

    root -> sections -> paragraphs -> sentences

Every node has the SHA-256 `hash` of its children's hashes; a sentence has that of its text. A paragraph
is a line. A section ends after a blank line, and after any paragraph whose hash begins with one of two
digits. That gives texts without structure sections of about eight paragraphs, whose bounds an edit
elsewhere cannot move. Everything is an expression of built-in functions, and nothing is shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.frames import column, let, text_or_empty, with_fields

# Each pattern cuts a text into parts that, in order, hold all its characters.
_PARAGRAPH = r"[^\n]++\n?|\n"
_SENTENCE = r"[^.!?。]++[.!?。]*+\s*+|[.!?。]++\s*+"
_SECTION_BOUNDARY_THRESHOLD = "2"
_LEVELS_BELOW_ROOT = 3
_SIDES = ("removed", "added")


def add_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `merkle_tree` and its root hash `fingerprint`. A null text has the tree of an empty one."""

    def fields(root: Column) -> Column:
        return F.struct(root.hash.alias("fingerprint"), root.alias("merkle_tree"))

    return with_fields(docs, let(merkle_tree(text_or_empty(text_col)), fields))


def merkle_tree(text: Column) -> Column:
    """The root of a whole text's tree: `hash`, `children` and `n_chars`. Null is read as empty."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(_split_text(text, _PARAGRAPH), _paragraph_node)
    return _branch_node(
        "root",
        let(paragraphs, _section_nodes),
        F.length(text).cast("long").alias("n_chars"),
    )


def compare_trees(rows: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """For two columns of trees, add the sentences `removed` from the old text and `added` in the new, and `likeness`.

    A sentence has its `paragraph` in its text and its number `sentence` in that, both from 0, and
    `n_chars`. Only branches without an equal on the other side are opened, so what was only moved is no
    edit; of equal nodes that one side has more of, the later ones count. `likeness` is the share of both
    texts' characters that lie in no edit, and 1 only for equal texts.
    """
    old, new = column(old_col), column(new_col)
    differ = ~old.hash.eqNullSafe(new.hash)
    roots = [
        F.array_compact(F.array(F.when(differ, tree))).alias(side)
        for tree, side in zip((old, new), _SIDES)
    ]
    rows = with_fields(rows, F.struct(*roots))
    for _ in range(_LEVELS_BELOW_ROOT):
        children = F.struct(
            *(F.flatten(f"{side}.children").alias(side) for side in _SIDES)
        )
        rows = with_fields(rows, let(children, _unmatched_nodes))

    total = old.n_chars + new.n_chars
    edited = F.aggregate(
        F.concat(*_SIDES).n_chars, F.lit(0.0), lambda so_far, n_chars: so_far + n_chars
    )
    return rows.withColumn(
        "likeness", F.when(differ, (total - edited) / (total + 1)).otherwise(1.0)
    )


def _split_text(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _hash(level: str, content: Column) -> Column:
    """The level is hashed in, so that no text can pose as a list of hashes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256).alias("hash")


def _branch_node(level: str, children: Column, *more: Column) -> Column:
    def node(nodes: Column) -> Column:
        return F.struct(
            _hash(level, F.array_join(nodes.hash, "")), nodes.alias("children"), *more
        )

    return let(children, node)


def _paragraph_node(text: Column, number: Column) -> Column:
    def leaf(sentence: Column, index: Column) -> Column:
        place = (number.alias("paragraph"), index.alias("sentence"))
        return F.struct(
            _hash("sentence", sentence), *place, F.length(sentence).alias("n_chars")
        )

    is_blank = F.btrim(text, F.lit(" \t\r\n")) == ""
    return _branch_node(
        "paragraph",
        F.transform(_split_text(text, _SENTENCE), leaf),
        is_blank.alias("is_blank"),
    )


def _section_nodes(paragraphs: Column) -> Column:
    runs = _split_array(
        paragraphs,
        lambda last, _: last.is_blank | (last.hash < _SECTION_BOUNDARY_THRESHOLD),
    )
    return F.transform(runs, lambda run: _branch_node("section", run))


def _split_array(items: Column, breaks: Callable[[Column, Column], Column]) -> Column:
    """Cut an array between each two neighbours for which `breaks` holds."""

    def is_bound(count: Column) -> Column:
        return (
            (count == 0)
            | (count == F.size(items))
            | breaks(F.get(items, count - 1), F.get(items, count))
        )

    def between(bounds: Column) -> Column:
        stops = F.slice(bounds, 2, F.size(bounds))
        return F.transform(
            stops,
            lambda stop, index: F.slice(items, bounds[index] + 1, stop - bounds[index]),
        )

    return let(F.filter(F.sequence(F.lit(0), F.size(items)), is_bound), between)


def _unmatched_nodes(sides: Column) -> Column:
    """The nodes that are left when those of equal hash are paired off between the sides, by sorting."""

    def tags(side: str) -> Column:
        def tag(node: Column, index: Column) -> Column:
            return F.struct(
                node.hash.alias("hash"), F.lit(side).alias("side"), index.alias("index")
            )

        return F.transform(sides[side], tag)

    def surplus(run: Column) -> Column:
        added = F.size(F.filter(run, lambda tag: tag.side == "added"))
        removed = F.size(run) - added
        return F.slice(
            run,
            F.when(added > removed, removed).otherwise(2 * added) + 1,
            F.abs(added - removed),
        )

    def nodes(left: Column, side: str) -> Column:
        indexes = F.sort_array(F.filter(left, lambda tag: tag.side == side).index)
        return F.transform(indexes, lambda index: sides[side][index]).alias(side)

    by_hash = F.sort_array(F.concat(*map(tags, _SIDES)))
    runs = let(
        by_hash,
        lambda ordered: _split_array(
            ordered, lambda one, other: one.hash != other.hash
        ),
    )
    return let(
        F.flatten(F.transform(runs, surplus)),
        lambda left: F.struct(*(nodes(left, side) for side in _SIDES)),
    )
