"""A plain-Python model of the block-page rules, used to check the Spark jobs.

It reads ``block_pages`` with pyarrow and applies the rules row by row:
simple and slow, but independent of any Spark plan.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

from ledgerflow.functions.base58check import is_valid_address

_INT = re.compile(r"[+-]?[0-9]+")


def parse_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def load_pages(folder: str):
    return pq.read_table(f"{folder}/block_pages.parquet").to_pylist()


def check(page):
    data = page["data"]
    if data is None:
        return "null_body", None, None, None
    p, total = parse_int(data["page"]), parse_int(data["page_total"])
    if p is None or total is None:
        return "bad_page_number", p, total, None
    if p != page["requested_page"]:
        return "page_mismatch", p, total, None
    lst = data["list"]
    if not lst:
        return "empty_page", p, total, None
    heights = [None if tx is None else tx["block_height"] for tx in lst]
    if any(h is None for h in heights) or len(set(heights)) > 1:
        return "mixed_heights", p, total, None
    return None, p, total, heights[0]


def kept_pages(pages):
    best = {}
    for page in pages:
        reason, p, total, height = check(page)
        if reason is not None:
            continue
        key = (height, p)
        if key not in best or page["fetch_id"] < best[key]["fetch_id"]:
            best[key] = dict(page, page=p, page_total=total, block_height=height)
    return list(best.values())


def raw_inputs(tx):
    out = []
    for i in tx["inputs"] or []:
        if i is None:
            continue
        out.extend(a for a in (i["prev_addresses"] or []) if a is not None)
    return out


def raw_outputs(tx):
    out = []
    for o in tx["outputs"] or []:
        if o is None:
            continue
        out.extend(a for a in (o["addresses"] or []) if a is not None)
    return out


def normalized(pages):
    rows = []
    for page in kept_pages(pages):
        for i, tx in enumerate(page["data"]["list"]):
            fee, value = tx["fee"], tx["outputs_value"]
            rows.append((
                page["block_height"], page["page"], i, fee, tx["block_time"],
                None if fee is None or value is None else fee + value,
                tuple(a for a in raw_inputs(tx) if is_valid_address(a)),
                tuple(a for a in raw_outputs(tx) if is_valid_address(a)),
            ))
    return rows


def address_validity(pages):
    counts = defaultdict(int)
    for page in kept_pages(pages):
        for tx in page["data"]["list"]:
            for a in raw_inputs(tx) + raw_outputs(tx):
                counts[a] += 1
    return [(a, is_valid_address(a), n) for a, n in counts.items()]


def invalid_address_share(pages):
    entries, invalid = defaultdict(int), defaultdict(int)
    for page in kept_pages(pages):
        h = page["block_height"]
        entries[h] += 0
        for tx in page["data"]["list"]:
            for a in raw_inputs(tx) + raw_outputs(tx):
                entries[h] += 1
                invalid[h] += 0 if is_valid_address(a) else 1
    return [(h, n, invalid[h], invalid[h] / n if n else None) for h, n in entries.items()]


def occurrence_counts(rows):
    tx_in, tx_out, tx_any, blocks = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(set)
    for r in rows:
        ins, outs = set(r[6]), set(r[7])
        for a in ins:
            tx_in[a] += 1
        for a in outs:
            tx_out[a] += 1
        for a in ins | outs:
            tx_any[a] += 1
            blocks[a].add(r[0])
    return [(a, tx_in[a], tx_out[a], n, len(blocks[a])) for a, n in tx_any.items()]


def first_seen(rows):
    best = {}
    for r in rows:
        for a in set(r[6]) | set(r[7]):
            key = (r[0], float("inf") if r[4] is None else r[4])
            if a not in best or key < best[a]:
                best[a] = key
    return [(a, h, None if t == float("inf") else t) for a, (h, t) in best.items()]


def clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        ins = list(dict.fromkeys(r[6]))
        for a in ins:
            parent.setdefault(a, a)
        for a in ins[1:]:
            ra, rb = find(a), find(ins[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    out = []
    for group in members.values():
        cid = min(group)
        out.extend((a, cid, len(group)) for a in group)
    return out


def reachability(rows, seed, max_hops=4):
    succ = defaultdict(set)
    for r in rows:
        for a in set(r[6]):
            succ[a].update(r[7])
    hops = {seed: 0}
    frontier = [seed]
    for h in range(1, max_hops + 1):
        nxt = []
        for a in frontier:
            for b in succ.get(a, ()):
                if b not in hops:
                    hops[b] = h
                    nxt.append(b)
        frontier = nxt
    return list(hops.items())
