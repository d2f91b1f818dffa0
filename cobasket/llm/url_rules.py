"""Allow and block lists for web addresses.

The rules form a trie: first the labels of the host from the last to the
first, then the segments of the path.  Walking an address down the trie meets
every rule that covers it, and the deepest one decides, so an allow entry can
sit inside a blocked domain and the other way round.  The trie is broadcast;
its size is that of the rule list, which the caller states in code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.expressions import ascii_lower

PATH = "/"  # leads from the host part of the trie to its path part
RULE = ""  # holds the rule that ends at a node; neither key is a host label


class Rule(NamedTuple):
    """``host`` covers its subdomains; ``path`` is a prefix that ends in ``/``."""

    verdict: str
    host: str
    path: str = "/"


# A small list for sites whose language sections are treated differently.
SECTION_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dictionaries: host labels in reverse, then path segments.

    Of two rules for the same place the later one holds.  Raises ValueError
    for a path that does not start and end with ``/``.
    """
    root: dict = {}
    for rule in rules:
        if not (rule.path.startswith("/") and rule.path.endswith("/")):
            raise ValueError(f"a rule's path starts and ends with '/': {rule.path!r}")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault(("host", label), {})
        node = node.setdefault(PATH, {})
        for segment in rule.path.split("/")[1:-1]:
            node = node.setdefault(("path", segment), {})
        node[RULE] = (rule.host + rule.path, rule.verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the most host labels, then the most path segments, that covers the address."""
    best = None
    segments = path.split("/")[1:-1] if path.startswith("/") else None
    node = trie
    for label in reversed(host.split(".")):
        node = node.get(("host", label))
        if node is None:
            return best
        inner = node.get(PATH)
        if inner is None or segments is None:
            continue
        found = inner.get(RULE)
        for segment in segments:
            inner = inner.get(("path", segment))
            if inner is None:
                break
            found = inner.get(RULE, found)
        best = found or best
    return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    absolute = F.instr(url, "://") > 0
    tail = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(tail, r"^[^/?#]*", 0)
    path = F.regexp_extract(tail, r"^[^/?#]*([^?#]*)", 1)
    return (
        F.when(absolute, ascii_lower(host)).otherwise(F.lit("")),
        F.when(absolute, path).otherwise(F.lit("")),
    )


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` is null where none covers the address; ``default`` then decides.
    Null and malformed addresses have an empty host and path and match no
    rule.  Repeated rows are judged alike, an empty table gives no rows.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    host, path = url_parts(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [longest_match(trie.value, h, p) for h, p in zip(batch["host"], batch["path"])]
            yield batch.assign(rule=[f and f[0] for f in found], verdict=[f[1] if f else default for f in found])

    kind = dict(pages.dtypes)["page_id"]
    return addresses.mapInPandas(judged, f"page_id {kind}, host string, path string, rule string, verdict string")
