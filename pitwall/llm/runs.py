"""Periodic runs: stretches of a text whose words repeat with a fixed period.

A run is found where its text ends, from a suffix automaton of the words.  The
automaton's links form a tree in which the path of a prefix holds all its
suffixes.  Appending a word accesses the path of the new prefix, as in a
link-cut tree, and recolours it with the word's place.  The colours found there
fall into few segments, each with the place where its suffixes last ended.  If
the distance from there is no more than the segment's longest suffix, the text
ends in a square of that period, and the square's left end is that of its run.
The run's right end is the last place where it is seen.

Most words are in no run.  In a run of at least three periods and ``least``
words, every window of ``least // 3`` words occurs again, so stretches without
such windows need no automaton.  No text is cut: a run always lies within one
of the stretches that remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import found_in_texts

#: A run is at least this many times as long as its period.
LEAST_PERIODS = 3


def repeating_stretches(words: list[bytes], least: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches in which every word lies in a window that occurs twice."""
    width = max(1, least // LEAST_PERIODS)
    if len(words) < max(least, width + 1):
        return []
    single = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = len(words) - width + 1
    windows = np.zeros(size, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + single[i:i + size]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(size, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    if not again.any():
        return []
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:size] += again
    steps[width:] -= again
    covered = np.concatenate(([0], np.cumsum(steps[:-1]) > 0, [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered)).tolist()
    return [(start, end) for start, end in zip(edges[::2], edges[1::2]) if end - start >= least]


class SuffixTree:
    """The link tree of the suffix automaton of ``words``, with the last place each suffix ended.

    The tree is complete before the first access, so fixed heavy paths take
    the part of a link-cut tree's changing ones.  Every path keeps its
    coloured segments as a stack, the one nearest the root on top.
    """

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.prefix = [0], [-1], []
        self._build(words)
        self._divide()

    def _build(self, words: list[int]) -> None:
        length, link, steps, last = self.length, self.link, [{}], 0
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            steps.append({})
            state, last = last, new
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = link[state]
            if state >= 0:
                target = steps[state][word]
                if length[target] > length[state] + 1:
                    copy = len(length)
                    length.append(length[state] + 1)
                    link.append(link[target])
                    steps.append(steps[target].copy())
                    link[target] = copy
                    while state >= 0 and steps[state].get(word) == target:
                        steps[state][word] = copy
                        state = link[state]
                    target = copy
                link[new] = target
            self.prefix.append(new)

    def _divide(self) -> None:
        """Name for every state the top of its heavy path."""
        order = np.argsort(self.length, kind="stable").tolist()
        size, heavy = [1] * len(order), [-1] * len(order)
        for state in reversed(order[1:]):
            above = self.link[state]
            size[above] += size[state]
            if heavy[above] < 0 or size[state] > size[heavy[above]]:
                heavy[above] = state
        self.top = list(range(len(order)))
        for state in order[1:]:
            if heavy[self.link[state]] == state:
                self.top[state] = self.top[self.link[state]]
        self.segments = {}

    def access(self, place: int):
        """Recolour the path of the prefix ending at ``place``.

        Yields (length, earlier): the longest suffix that also ended at the
        place ``earlier``, for each colour found on the path.
        """
        state, seen = self.prefix[place], -1
        while state > 0:
            top, reach = self.top[state], self.length[state]
            segments = self.segments.setdefault(top, [])
            found = []
            while segments:
                deepest, earlier = segments[-1]
                found.append((min(deepest, reach), earlier))
                if deepest > reach:
                    break
                segments.pop()
                if deepest == reach:
                    break
            segments.append((reach, place))
            for length, earlier in reversed(found):
                if earlier != seen:
                    yield length, earlier
                    seen = earlier
            state = self.link[top]


def find_runs(words: list[bytes], least: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start, then period.

    A run has at least ``least`` words and three periods, its period is its
    smallest, and no neighbouring word continues it.
    """
    found = []
    for start, end in repeating_stretches(words, least):
        numbers = {}
        tree = SuffixTree([numbers.setdefault(word, len(numbers)) for word in words[start:end]])
        ends = {}
        for place in range(end - start):
            for length, earlier in tree.access(place):
                period = place - earlier
                size = length + period
                if size >= least and size >= LEAST_PERIODS * period:
                    ends[place - size + 1, period] = place
        found += [(start + first, last - first + 1, period) for (first, period), last in ends.items()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of each run."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def periodic_runs(documents: DataFrame, least: int = 24) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists start, length and period in words, which are separated by
    ASCII white space; ``collapsed`` is the text without the repeats, its words
    joined by one space.  A null text counts as empty: no runs, empty text.
    Rows that repeat an id, or have none, are kept.
    """
    one = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def task():
        def find(texts):
            split = [text.split() for text in texts]
            runs = [find_runs(words, least) for words in split]
            collapsed = [b" ".join(without_repeats(words, own)).decode() for words, own in zip(split, runs)]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            return [pa.array(rows, pa.list_(one)), pa.array(collapsed, pa.string())]
        return find

    return found_in_texts(
        documents, "runs array<struct<start: long, length: long, period: long>>, collapsed string", task)


def run_report(documents: DataFrame, least: int = 24) -> DataFrame:
    """One row per document: its number of runs, its strongest run, and digests of all runs and of the rest.

    The strongest run has the greatest length/period; ties go to the smallest
    start, then the smallest period.  Without any run its columns are null.
    """
    def by_strength(a, b):
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(more > less, -1).when(more < less, 1).otherwise(0)

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    # The sort is stable, and runs come by start, then period.
    best = F.get(F.array_sort("runs", by_strength), F.lit(0))
    found = periodic_runs(documents, least).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "best.*",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
