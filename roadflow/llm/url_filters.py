"""Judging URLs by wildcard rules, all rules at once.

Rules are glob patterns over a canonical URL: a dot, the host with A-Z in
lower case, and the path (no scheme, query or fragment), for example
``.www.example.com/en/page``. In a pattern ``?`` stands for one character,
``*`` for any run within the host or one path segment, ``**`` for any run.

The patterns are packed side by side into the bits of a few 64-bit words,
one bit for each pattern position (a multiword Shift-And automaton). Reading
one character moves every pattern of every URL in a batch by a shift and a
mask; a star is a position that may keep its bit. The cost of a URL depends on
its length and on the number of words, not on the single rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: After the first ``://``: the host, then the path, as far as ``?`` or ``#``.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``name`` is reported with a match; of several matches the longest name wins."""
    name: str
    verdict: str
    pattern: str


def site_rule(verdict: str, name: str) -> Rule:
    """A rule for a host with its subdomains, from a path on: ``example.com/en/``."""
    return Rule(name, verdict, f"*.{name}**")


#: Which sites of the crawl to take: one domain, with exceptions by language folder.
SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)


class RuleAutomaton:
    """The packed masks of a list of rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = sorted(rules, key=lambda r: -len(r.name))
        elements = [re.findall(r"\*\*|.", r.pattern, re.S) for r in self.rules]
        size = sum(1 + sum(x not in ("*", "**") for x in e) for e in elements)
        letters = sorted({x for e in elements for x in e} - {"*", "**", "?"} | {"/"})
        self.classes = {c: i + 1 for i, c in enumerate(letters)}
        move = np.zeros((len(letters) + 1, size), bool)
        stay = np.zeros_like(move)
        first, self.finals, at = np.zeros(size, bool), [], 0
        for pattern in elements:
            first[at] = True
            for x in pattern:
                if x == "**":
                    stay[:, at] = True
                elif x == "*":
                    stay[:, at] |= np.arange(len(stay)) != self.classes["/"]
                else:
                    at += 1
                    move[slice(None) if x == "?" else self.classes[x], at] = True
            self.finals.append(at)
            at += 1
        self.move, self.stay, self.first = _packed(move), _packed(stay), _packed(first[None])[0]
        self.codes = np.array([ord(c) for c in letters], np.uint32)

    def match(self, urls: list[str]) -> np.ndarray:
        """For each URL the index of the winning rule in ``rules``, or -1."""
        length = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-length, kind="stable")
        text = np.frombuffer("".join(urls).encode("utf-32-le", "surrogatepass"), np.uint32)
        place = np.searchsorted(self.codes, text)
        place[place == len(self.codes)] = 0
        kind = np.where(self.codes[place] == text, place + 1, 0)
        start = (np.cumsum(length) - length)[order]
        state = np.repeat(self.first[None], len(urls), 0)
        sizes = -length[order]
        for i in range(int(length.max(initial=0))):
            live = int(np.searchsorted(sizes, -i, "left"))  # URLs longer than i, longest first
            c, now = kind[start[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.move[c]) | (now & self.stay[c])
        found = np.full(len(urls), -1)
        for index in reversed(range(len(self.rules))):
            word, bit = divmod(self.finals[index], 64)
            found[order[(state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1]] = index
        return found


def _packed(bits: np.ndarray) -> np.ndarray:
    width = -(-bits.shape[1] // 64) * 64
    padded = np.zeros((len(bits), width), bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def judge_urls(df: DataFrame, url: str = "url", rules: tuple[Rule, ...] = SITE_RULES,
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    A URL that no rule fits has a null ``rule`` and the ``default`` verdict;
    so has a null or empty one. Repeated rows are judged alike.
    """
    automaton = RuleAutomaton(tuple(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([r.name for r in automaton.rules] + [None], object)
        verdicts = np.array([r.verdict for r in automaton.rules] + [default], object)
        for canonical in batches:
            found = automaton.match(canonical.tolist())
            yield pd.DataFrame({"rule": names[found], "verdict": verdicts[found]})

    parts = df.withColumns({"host": host_of(df[url]), "path": path_of(df[url])})
    out = parts.withColumn("__judged", judged(F.concat(F.lit("."), "host", "path")))
    return out.withColumns({"rule": F.col("__judged.rule"),
                            "verdict": F.col("__judged.verdict")}).drop("__judged")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl's pages with the verdict of the site rules on each URL."""
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
