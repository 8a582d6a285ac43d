"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from carestats.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, at string"


def plain_trie(rebuilt: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(set), defaultdict(set)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    out = {}
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(rebuilt[c]) == len(node))
        out[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def opened_by_families(conversations: dict[int, list[tuple[str, str]]]) -> dict[int, list[tuple[str, str]]]:
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in conversations}
    return {c: conversations.get(c - c % 20, [])[: taken[c]] + turns[taken[c] :] for c, turns in conversations.items()}


def found(nodes) -> dict[tuple[int, int], tuple]:
    rows = nodes.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("block", [3, 4_096])
def test_every_node_against_a_trie_in_memory(spark, monkeypatch, block):
    # Made up for the test: few different turns, many copies, a long conversation twice, and turns without role or text.
    monkeypatch.setattr(trie, "BLOCK", block)
    rng = random.Random(8)
    turns = [("user", "a b"), ("user", "a  b c"), (None, "d"), ("assistant", None), ("", "é f\tg")]
    conversations = {c: rng.choices(turns, k=rng.choice([1, 2, 3, 5, 9])) for c in range(0, 160) if c % 7}
    conversations |= {c: [turns[0]] * 4 for c in range(200, 240)} | {c: [turns[i % 3] for i in range(70)] for c in (301, 302)}
    rows = [(c, None if at == 0 else at * 5, *turn, "clash") for c, own in conversations.items() for at, turn in enumerate(own)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "clash")], SCHEMA).repartition(5)
    filled = {c: [(role or "", text or "") for role, text in own] for c, own in conversations.items()}
    numbered = trie.numbered_turns(table)
    assert found(trie.prefix_trie(trie.with_shared_openings(numbered))) == plain_trie(opened_by_families(filled))
    assert found(trie.prefix_trie(numbered.union(trie.conversation_tops(numbered)))) == plain_trie(filled)


def test_no_conversations_give_no_nodes(spark):
    empty = trie.numbered_turns(spark.createDataFrame([], SCHEMA))
    assert trie.prefix_trie(trie.with_shared_openings(empty)).count() == 0


def test_trie_of_the_given_conversations(spark, data_root):
    source = f"{data_root}/sf0.01"
    turns = defaultdict(list)
    for row in spark.read.parquet(f"{source}/conversations.parquet").orderBy("conv_id", "turn").collect():
        turns[row.conv_id].append((row.role, row.text))
    assert found(trie.conversation_trie(spark, source)) == plain_trie(opened_by_families(turns))
