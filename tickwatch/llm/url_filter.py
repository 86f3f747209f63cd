"""URL filter lists, evaluated as one bit-parallel automaton over canonical URLs.

All glob rules are packed into the bits of a few 64-bit words.  Each URL character
moves every rule forward at once (shift, then mask), so the cost of a URL does not
depend on how many of the packed rules could match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.session import ship_package
from tickwatch.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostRule:
    """Applies to a host with all its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


HOST_RULES = (
    HostRule("com", "/", ALLOW),
    HostRule("example.com", "/en/", BLOCK),
    HostRule("www.example.com", "/en/", ALLOW),
    HostRule("net", "/es/", BLOCK),
    HostRule("net", "/fr/", BLOCK),
)
# Hosts with a label that starts like this are blocked unless a host rule decides.
BLOCKED_GLOBS = ("*.spam**", "*.casino**", "*.porn**")


class GlobAutomaton:
    """Shift-And simulation of many anchored glob patterns.

    `*` stands for any characters but `/`, `**` for any characters, `?` for one
    character other than `/`; everything else is literal.  A pattern takes one bit
    for its start and one for each literal; a wildcard is a loop on the bit before it.
    """

    def __init__(self, patterns: Sequence[str]):
        plans = [self._steps(p.encode()) for p in patterns]
        width = max(1, -(-sum(len(s) for s in plans) // 64))
        self.step = np.zeros((256, width), dtype=np.uint64)
        self.stay = np.zeros((256, width), dtype=np.uint64)
        self.start = np.zeros(width, dtype=np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        bit = 0
        for steps in plans:
            for i, (accepts, loops) in enumerate(steps):
                word, mask = bit // 64, np.uint64(1) << np.uint64(bit % 64)
                self.step[accepts, word] |= mask
                self.stay[loops, word] |= mask
                if i == 0:
                    self.start[word] |= mask
                bit += 1
            self.final.append((word, mask))

    @staticmethod
    def _steps(pattern: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each state, the characters that lead into it and those that it stays on."""
        every, no_slash = np.ones(256, dtype=bool), np.arange(256) != ord("/")
        none = np.zeros(256, dtype=bool)
        steps, i = [(none, none)], 0
        while i < len(pattern):
            if pattern[i:i + 1] == b"*":
                deep = pattern[i + 1:i + 2] == b"*"
                steps[-1] = (steps[-1][0], every if deep else no_slash)
                i += 2 if deep else 1
                continue
            steps.append((no_slash if pattern[i:i + 1] == b"?" else np.arange(256) == pattern[i], none))
            i += 1
        return steps

    def matches(self, values: Sequence[bytes]) -> np.ndarray:
        """A row for each value and a column for each pattern: whether the whole value matches."""
        sizes = np.array([len(v) for v in values], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        buffer = np.frombuffer(b"".join(values), dtype=np.uint8)
        begin = (np.cumsum(sizes) - sizes)[order]
        longest_first = sizes[order]
        state = np.tile(self.start, (len(values), 1))
        for place in range(int(longest_first[0]) if len(values) else 0):
            live = int(np.searchsorted(-longest_first, -place, side="left"))
            now, char = state[:live], buffer[begin[:live] + place]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[char]) | (now & self.stay[char])
        found = np.empty((len(values), len(self.final)), dtype=bool)
        for column, (word, mask) in enumerate(self.final):
            found[order, column] = (state[:, word] & mask) != 0
        return found


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, A-Z lower-cased; empty without `://`."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_behind_scheme(url), "^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.regexp_extract(_behind_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[HostRule] = HOST_RULES,
               blocked: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """page_id, host, path, the deciding rule and the verdict for every page's url.

    The longest fitting host rule decides; of equally long ones the first listed.  Without
    one, `rule` is null and the url is blocked if it matches a glob of `blocked`, else
    allowed.  A null url, or one without `://`, has an empty host and path and is allowed.
    Rows with the same page_id are judged each for itself.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = GlobAutomaton([r.glob for r in ranked] + list(blocked))

    @F.pandas_udf("rule string, verdict string")
    def judge(canonical: pd.Series) -> pd.DataFrame:
        found = automaton.matches([v.encode() for v in canonical])
        by_rule = found[:, :len(ranked)]
        first = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1), len(ranked))
        otherwise = np.where(found[:, len(ranked):].any(axis=1), BLOCK, ALLOW)
        texts = np.array([r.text for r in ranked] + [None], dtype=object)
        verdicts = np.array([r.verdict for r in ranked] + [None], dtype=object)[first]
        return pd.DataFrame({"rule": texts[first], "verdict": np.where(first < len(ranked), verdicts, otherwise)})

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("judged", judge(F.concat(F.lit("."), "host", "path")))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page's url, judged by the default filter lists."""
    return judge_urls(read_table(spark, folder, "pages"))
