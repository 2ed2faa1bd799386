"""Allow and block rules for web pages, looked up in a trie of host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
VERDICT = "host string, path string, rule string, verdict string"


class Rule(NamedTuple):
    """A rule for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class Node:
    """A host label or path segment: what may follow, the paths below a host, and rules that end here."""

    __slots__ = ("below", "paths", "ends")

    def __init__(self) -> None:
        self.below: dict[str, Node] = {}
        self.paths: Node | None = None
        self.ends: dict[str, Rule] = {}


def build_trie(rules: list[Rule]) -> Node:
    """Later rules for the same host and path give way to a block."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.translate(LOWER).split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *whole, last = rule.path.split("/")
        for segment in whole:
            node = node.below.setdefault(segment, Node())
        if last not in node.ends or rule.verdict == "block":
            node.ends[last] = rule
    return root


def longest_match(trie: Node, host: str, path: str) -> Rule | None:
    """The fitting rule with most characters in host and path, then in the host."""
    found, segments, node = [], path.split("/"), trie
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        at = node.paths
        for segment in segments:
            if at is None:
                break
            if at.ends:
                found += [at.ends[segment[:n]] for n in range(len(segment) + 1) if segment[:n] in at.ends]
            at = at.below.get(segment)
    return max(found, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def split_url(url: str | None) -> tuple[str, str]:
    parts = ADDRESS.search(url) if url else None
    return (parts[1].translate(LOWER), parts[2]) if parts else ("", "")


def judge_url(spark: SparkSession, url: Column, rules: list[Rule], default: str = "allow", max_rules: int = 5_000_000) -> Column:
    """A struct of ``host``, ``path``, the ``rule`` that decides and the ``verdict`` for each url.

    A url that no rule fits gets ``default`` and a null rule; so does a null
    url or one without ``://``, whose host and path are empty. The trie is
    broadcast, so more than ``max_rules`` rules are refused.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are too many to broadcast; the limit is {max_rules}")
    shared = spark.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for url in urls:
                host, path = split_url(url)
                rule = longest_match(shared.value, host, path)
                rows.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else default))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return judge(url)
