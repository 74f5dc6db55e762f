"""Filtering URLs by rules on hosts and path prefixes.

All rules are stored in one file: their 64-bit digests as a sorted array, and their
strings behind it.  Tasks map the file into memory, so that the workers of a machine share
one copy, and look up all hosts and path prefixes of a batch of URLs with one binary
search.  A rule counts only if its stored string is equal, not just its digest.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.session import checkpoint_root
from audience_engine.sources.tables import read_table

#: What happens to pages by host and start of path; the longest rule that fits decides.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def pack_rules(rules: dict[str, str]) -> bytes:
    """The rule file: count, sorted digests, ends of the strings, verdicts (1 blocks), strings."""
    entries = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict == "block") for rule, verdict in rules.items())
    ends = np.cumsum([len(rule) for _, rule, _ in entries], dtype="<u8")
    return b"".join([np.uint64(len(entries)).tobytes(), np.array([k for k, _, _ in entries], "<u8").tobytes(), ends.tobytes(),
                     np.array([b for _, _, b in entries], "u1").tobytes(), *(rule for _, rule, _ in entries)])


class RuleIndex:
    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        count = int(data[:8].view("<u8")[0])
        self._digests = data[8:8 + 8 * count].view("<u8")
        self._ends = data[8 + 8 * count:8 + 16 * count].view("<u8")
        self._blocks = data[8 + 16 * count:8 + 17 * count]
        self._strings = data[8 + 17 * count:]

    def find(self, candidates: list[str]) -> Iterator[tuple[int, str]]:
        """``(candidate's index, verdict)`` of every candidate that is a rule."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, candidates), "<u8", len(candidates))
        first = np.searchsorted(self._digests, wanted, "left")
        last = np.searchsorted(self._digests, wanted, "right")
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):  # rules whose digests collide stand side by side
                start = int(self._ends[at - 1]) if at else 0
                if self._strings[start:int(self._ends[at])].tobytes() == candidates[i].encode():
                    yield int(i), "block" if self._blocks[at] else "allow"


def _judge_task(batches: Iterator[pa.RecordBatch], file_name: str, path_lengths: list[int], depth: int, default: str,
                schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    index = RuleIndex(SparkFiles.get(file_name))
    for batch in batches:
        candidates, owners = [], []
        for row, (host, path) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            labels = host.rsplit(".", depth)[-depth:] if host else []  # no rule's host has more
            for at in range(len(labels)):
                domain = ".".join(labels[at:])
                for length in path_lengths:
                    if length <= len(path):
                        candidates.append(domain + path[:length])
                        owners.append(row)
        rules: list[str | None] = [None] * batch.num_rows
        verdicts = [default] * batch.num_rows
        for i, verdict in index.find(candidates):
            row = owners[i]
            if rules[row] is None or len(candidates[i]) > len(rules[row]):
                rules[row], verdicts[row] = candidates[i], verdict
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                         schema=schema)


def _share_file(spark: SparkSession, data: bytes) -> str:
    """Put a file where every executor, also one started later, gets a copy; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(checkpoint_root(spark), name))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def filter_urls(pages: DataFrame, rules: dict[str, str] | Iterable[tuple[str, str]], id_col: str = "page_id",
                url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    A rule is a host and the start of a path (``example.net/en/``) with ``allow`` or
    ``block``; it holds for the host and its subdomains.  A URL without a fitting rule gets
    ``default``.  The host is what stands between ``://`` and the path, in lower case; a
    null URL or one without ``://`` has an empty host and path, and no rule fits it.
    Repeated rows are judged each on its own; other columns are ignored.

    Returns ``(page_id, host, path, rule, verdict)``.
    """
    rules = dict(rules)
    url = F.coalesce(F.col(url_col), F.lit(""))
    source = pages.select(F.col(id_col).alias("page_id"),
                          F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER).alias("host"),
                          F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1).alias("path"))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    depth = max((rule[:rule.index("/")].count(".") + 1 for rule in rules), default=1)
    return map_batches(source, _judge_task, ["page_id", "host", "path"], "rule string, verdict string",
                       file_name=_share_file(pages.sparkSession, pack_rules(rules)), path_lengths=lengths, depth=depth, default=default)


def run_filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return filter_urls(read_table(spark, tables_dir, "pages"), RULES)
