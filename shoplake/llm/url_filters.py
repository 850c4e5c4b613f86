"""Allow and block lists for URLs.

The rules form a trie: first the host's labels from the right, so that a rule also holds for
subdomains, then the segments of the path. The trie is as small as the rule list, which
its owner writes, and goes to every task. A URL is walked once; the deepest rule on its way
decides, with the more specific host before the longer path.

The host is what stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
with A-Z in lower case; the path follows up to ``?``, ``#`` or the end. Without ``://``, and
for a null URL, both are empty and no rule fits. URLs without a rule get the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``verdict`` is allow or block; ``path`` is a prefix of the URL's path, such as ``/`` or ``/en/``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Node:
    """A place in the trie; ``prefixes`` holds the rules whose path ends inside the next segment."""

    hosts: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    prefixes: dict[str, Rule] = field(default_factory=dict)


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of the rules; of two rules with the same host and path, the block rule holds."""
    root = Node()
    for rule in sorted(rules, key=lambda r: r.verdict):  # allow before block
        node = root
        for label in reversed(rule.host.translate(str.maketrans(ascii_uppercase, ascii_lowercase)).split(".")):
            node = node.hosts.setdefault(label, Node())
        *whole, last = rule.path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.prefixes[last] = rule
    return root


def _longest_path(node: Node, segments: list[str]) -> Rule | None:
    found = None
    for segment in segments:
        fits = [prefix for prefix in node.prefixes if segment.startswith(prefix)]
        if fits:
            found = node.prefixes[max(fits, key=len)]
        node = node.segments.get(segment)
        if node is None:
            break
    return found


def find_rule(trie: Node, host: str, path: str) -> Rule | None:
    """The most specific rule for a host and a path."""
    node, found, segments = trie, None, path.split("/")
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        found = _longest_path(node, segments) or found
    return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and ``verdict``."""
    trie = build_trie(rules)

    @F.pandas_udf("rule string, verdict string")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [find_rule(trie, host, path) for host, path in zip(hosts, paths)]
            yield pd.DataFrame(
                {
                    "rule": [rule and rule.host + rule.path for rule in found],
                    "verdict": [rule.verdict if rule else default for rule in found],
                }
            )

    host, path = url_parts(F.col(url))
    judged = look_up(host, path)
    return pages.withColumns({"host": host, "path": path, "rule": judged["rule"], "verdict": judged["verdict"]})
