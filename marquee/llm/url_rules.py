"""Allowing and blocking urls by host and path rules kept in a trie.

The trie's first levels are host labels from the last to the first, so a rule for a host also fits
its subdomains; the levels below are path segments. One walk per url finds the longest rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    below: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    rule: UrlRule | None = None
    #: Rules whose path ends inside a segment, by that beginning.
    partial: dict[str, UrlRule] = field(default_factory=dict)


def _segments(path: str) -> tuple[list[str], str]:
    """Whole segments, each with the slash that ends it, and the unfinished rest."""
    *whole, rest = path.split("/")
    return whole, rest


class UrlTrie:
    """Finds the longest rule that fits a host and path: most host labels first, then most path.

    Of two rules with the same host and path, the later one counts.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self._root = _Node()
        for rule in rules:
            node = self._root
            for label in reversed(rule.host.split(".")) if rule.host else ():
                node = node.below.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            whole, rest = _segments(rule.path)
            for segment in whole:
                node = node.below.setdefault(segment, _Node())
            if rest:
                node.partial[rest] = rule
            else:
                node.rule = rule

    def find(self, host: str, path: str) -> UrlRule | None:
        node, best = self._root, self._find_path(self._root.paths, path)
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            best = self._find_path(node.paths, path) or best
        return best

    @staticmethod
    def _find_path(node: _Node | None, path: str) -> UrlRule | None:
        best = None
        whole, rest = _segments(path)
        for segment in [*whole, rest]:
            if node is None:
                return best
            best = node.rule or best
            fitting = [p for p in node.partial if segment.startswith(p)]
            best = node.partial[max(fitting, key=len)] if fitting else best
            node = node.below.get(segment)
        return best


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url_col: str = "url",
               max_rules: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rule`` is the longest fitting rule's text, or NULL, where ``default`` is the verdict. A NULL
    url, or one without ``://``, has an empty host and path, which only a rule for every host fits.
    Columns of ``pages`` that share a name with the results are replaced. The trie is broadcast, so
    more than ``max_rules`` rules raise an error.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are too many to broadcast; the limit is {max_rules}")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in batches:
            found = [find(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [str(r) if r else None for r in found],
                                "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # The page's own columns travel as one, so that none can share a name with a step.
    out = pages.select(F.struct(F.lit(0), *others).alias("page"), url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    return out.withColumn("judged", judge("host", "path")).select(
        *[F.col("page")[c].alias(c) for c in others], "host", "path", "judged.rule", "judged.verdict")
