"""Periodic runs: stretches of a text in which the same words come around again
and again, as in looping model output or scraped listings.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds at least three periods and 24 words, and that no
neighbouring word extends.  Every run is found:

* Periods of up to eight words are too short for sampling.  The words are
  compared with those ``q`` places ahead, for each such ``q``.
* Longer periods are grouped into scales, each reaching half as far again as
  the one before.  At every place a fingerprint covers as many words as the
  scale's longest period.  The smallest fingerprint of each window is kept: its
  place depends on nothing but the words around it, so inside a run it comes
  back one period later.  Neighbours among equal fingerprints that lie a
  period of the scale apart are then extended word by word.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidemark.llm.batches import append_results

MIN_WORDS = 24
MIN_PERIODS = 3
# Up to here the minimum of words, not of periods, decides what a run is.
SHORT_PERIOD = MIN_WORDS // MIN_PERIODS

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair, in 64 bits."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + b
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (a minimum or maximum) of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return values if size == width else best(values[: size - width], values[width - size :])


def equal_ahead(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch of places around ``at`` whose words equal those a period ahead."""
    start, end, step = at, at, 64
    while end < len(words) - period:
        upto = min(end + step, len(words) - period)
        differ = words[end:upto] != words[end + period : upto + period]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = upto, 2 * step
    step = 64
    while start > 0:
        upto = max(start - step, 0)
        differ = (words[upto:start] != words[upto + period : start + period])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start, step = upto, 2 * step
    return start, end


def is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of at least two periods has no shorter one, which would divide it."""
    first, left, factor = words[start : start + period], period, 2
    while left > 1:
        if left % factor:
            factor = factor + 1 if factor * factor <= left else left
            continue
        part = period // factor
        if np.array_equal(first, words[start + part : start + part + period]):
            return False
        while left % factor == 0:
            left //= factor
    return True


def short_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs with periods up to ``SHORT_PERIOD``, by comparing words so far apart."""
    found = []
    for period in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        breaks = np.flatnonzero(words[period:] != words[:-period])
        starts = np.concatenate(([0], breaks + 1))
        lengths = np.concatenate((breaks, [len(words) - period])) - starts + period
        for i in np.flatnonzero(lengths >= MIN_WORDS):
            if is_smallest(words, int(starts[i]), period):
                found.append((int(starts[i]), int(lengths[i]), period))
    return found


def seeds(words: np.ndarray, longest: int):
    """Places and distances of equal window minima, scale by scale.

    ``longest`` is the longest period looked for.  With contexts of ``reach``
    words and windows of ``2 * low + 3 - reach`` places, three periods hold
    two equal windows; the contexts are at least a period long, so no equal
    one lies between the two minima.
    """
    prints, size, low = mixed(words.astype(np.uint64), np.uint64(1)), 1, SHORT_PERIOD
    while low < longest:
        reach = low + low // 2
        while 2 * size <= reach:
            prints = mixed(prints[:-size], prints[size:])
            size *= 2
        contexts = mixed(prints[: len(prints) + size - reach], prints[reach - size :])
        width = 2 * low + 3 - reach
        if len(contexts) < width:
            return
        edge = np.zeros(width - 1, np.uint64)
        least = np.concatenate((edge, sliding(np.minimum, contexts, width), edge))
        # A place is kept if it holds the minimum of any window around it.
        kept = np.flatnonzero(sliding(np.maximum, least, width) == contexts)
        kept = kept[np.argsort(contexts[kept], kind="stable")]
        apart = np.diff(kept)
        equal = (apart > low) & (apart <= reach) & (contexts[kept[1:]] == contexts[kept[:-1]])
        yield from sorted(zip(apart[equal].tolist(), kept[:-1][equal].tolist()))
        low = reach


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs in numbered words as ``(start, length, period)``, by start and then period.

    ``longest`` is the longest period to look for, by default any."""
    found = short_runs(words)
    last, end = 0, 0
    for period, at in seeds(words, len(words) // MIN_PERIODS if longest is None else longest):
        if period == last and at < end:
            continue  # the stretch extended last holds this pair too
        start, end = equal_ahead(words, at, period)
        last, length = period, end - start + period
        if length >= MIN_PERIODS * period and is_smallest(words, start, period):
            found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[str]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Each text's runs, and its words without the repeats, joined by one space.

    The texts are searched as one row of numbers, in which a number of its own
    ends each text, so that no run crosses from one to the next."""
    split = [text.encode().split() for text in texts]
    numbers: dict[bytes, int] = {}
    fresh = count()
    coded = []
    for words in split:
        coded.extend([numbers[w] if w in numbers else numbers.setdefault(w, next(fresh)) for w in words])
        coded.append(next(fresh))
    lengths = [len(words) + 1 for words in split]
    ends = np.cumsum(lengths)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(np.array(coded, np.int64), max(lengths) // MIN_PERIODS):
        i = int(np.searchsorted(ends, start, "right"))
        runs[i].append((start - int(ends[i]) + lengths[i], length, period))
    results = []
    for words, own in zip(split, runs):
        kept = np.ones(len(words), bool)
        for start, length, period in own:
            kept[start + period : start + length] = False
        results.append((own, b" ".join([w for w, k in zip(words, kept) if k] if own else words).decode()))
    return results


def add_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Append ``runs``, each text's runs by start and then period, and ``collapsed_text``.

    Words are what white space (ASCII) separates, numbered from 0.
    ``collapsed_text`` holds the words, joined by one space, without those that
    any run repeats after its first period.  A null or empty text has no runs
    and collapses to an empty one.  Repeated rows are searched
    each, columns already named like the new ones are replaced, and an empty
    table stays empty.
    """
    return append_results(df, text, lambda: runs_of_texts, [StructField("runs", ArrayType(RUN)), StructField("collapsed_text", StringType())])


def strongest_run(runs: str) -> Column:
    """The run with the most periods; of equal ones the first to start, then the shortest period."""

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*[F.nullif(F.signum(x), F.lit(0.0)) for x in (more, a["start"] - b["start"], a["period"] - b["period"])], F.lit(0.0)).cast("int")

    return F.try_element_at(F.array_sort(runs, order), F.lit(1))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = add_runs(documents.select("doc_id", "text")).withColumn("_best", strongest_run("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_best.*",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
