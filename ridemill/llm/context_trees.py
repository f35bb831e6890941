"""Prediction by partial matching with frozen statistics (Cleary and Witten, 1984; Moffat, 1990).

A symbol is coded in the longest context that has seen it. Each longer context costs an escape, whose
count is the number of distinct symbols seen there (method C), and rules those symbols out further
down (exclusion). Symbols are bytes, and a gram is packed into an integer with its last symbol lowest.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm import ragged

# Stands before the first symbol of a sequence. UTF-8 never uses this byte.
START = 0xFF
MAX_ORDER = 6
# A branch is all contexts that end in the same two bytes. At order 3 it has at most 65,792 nodes.
BRANCHES = range(1 << 16)


class _Level(NamedTuple):
    """The contexts of one length. The last of `escape_bits` is 0 and serves contexts never seen."""

    grams: pd.Index
    symbol_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    levels: tuple[_Level, ...]

    @property
    def order(self) -> int:
        return len(self.levels) - 1

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The exact code length of each gram's last symbol, given the symbols before it."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            grams = grams & suffix_mask(depth + 1)
            found = level.grams.get_indexer(grams)
            seen = found >= 0
            bits[pending[seen]] += level.symbol_bits[found[seen]]
            pending, grams = pending[~seen], grams[~seen]
            bits[pending] += level.escape_bits[level.contexts.get_indexer(grams >> 8)]
        bits[pending] += 8
        return bits


def suffix_mask(count: int) -> int:
    """The mask that keeps so many symbols of a gram."""
    return (1 << 8 * count) - 1


def encode_ngrams(symbols: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For each symbol of each sequence, the gram of it and the `order` symbols before it."""
    grams = symbols.astype(np.int64)
    firsts = ragged.first_element_indices(offsets)
    for back in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[firsts] = START
        grams |= symbols.astype(np.int64) << 8 * back
    return grams


def branch_ids(grams: np.ndarray) -> np.ndarray:
    """The branch in which each gram's last symbol is coded: the byte before it, then the byte before that."""
    return grams & 0xFF00 | grams >> 16 & 0xFF


def count_nodes(counts: DataFrame, order: int) -> DataFrame:
    """The count `n` of every `name`, `depth` and `gram`, from partial counts of the full-length grams."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND(suffix_mask(depth + 1))
            for depth in range(order + 1)
        )
    )
    return (
        counts.groupBy("name", "gram")
        .agg(F.sum("n").alias("n"))
        .select("name", F.posexplode(suffixes).alias("depth", "gram"), "n")
        .groupBy("name", "depth", "gram")
        .agg(F.sum("n").alias("n"))
    )


def split_branches(nodes: DataFrame, size: int) -> list[range]:
    """Cut `BRANCHES` into ranges that hold at most `size` of `nodes`; a larger branch is a range of its own."""
    counted = nodes.groupBy(_branch_id_column()).count().toArrow()
    sizes = np.zeros(len(BRANCHES), np.int64)
    sizes[counted["branch"].to_numpy()] = counted["count"].to_numpy()
    return [BRANCHES[part] for part in ragged.batch_slices(sizes, size)]


def filter_nodes_by_branch(nodes: DataFrame, branches: range) -> DataFrame:
    """The nodes of `branches`, and those of the contexts of one byte or none that they escape to."""
    depth = F.col("depth")
    first = (
        F.when(depth == 0, 0)
        .when(depth == 1, branches.start & 0xFF00)
        .otherwise(branches.start)
    )
    return nodes.where(_branch_id_column().between(first, branches.stop - 1))


def build_tree(nodes: pd.DataFrame, order: int) -> ContextTree:
    """Turn the counts `n` of each `depth` and `gram` into code lengths."""
    levels: list[_Level] = []
    for depth in range(order + 1):
        rows = nodes[nodes["depth"] == depth].sort_values("gram")
        grams = rows["gram"].to_numpy(np.int64)
        counts = rows["n"].to_numpy(np.float64)
        contexts, context_of, escapes = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_of, counts) + escapes
        # Ruling out a context's symbols scales up all that the shorter context has left.
        excluded = np.bincount(
            context_of, np.exp2(-ContextTree(tuple(levels)).bits(grams))
        )
        escape_bits = np.append(np.log2(totals / escapes * (1 - excluded)), 0)
        levels.append(
            _Level(
                pd.Index(grams),
                np.log2(totals[context_of] / counts),
                pd.Index(contexts),
                escape_bits,
            )
        )
    return ContextTree(tuple(levels))


def _branch_id_column() -> Column:
    """`branch_of` the column `gram`."""
    return (
        F.col("gram")
        .bitwiseAND(0xFF00)
        .bitwiseOR(F.shiftright("gram", 16).bitwiseAND(0xFF))
        .alias("branch")
    )
