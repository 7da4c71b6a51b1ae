"""Repair of the turns of conversations, with the cheapest edits.

A repaired conversation reads system?, (user, assistant)+ or is empty.  Blank and
repeated turns have to go.  Others can stay, get the role user or assistant, or be
deleted, and empty turns can be inserted anywhere.

The roles that a span of turns can yield are parsed as in CYK.  A cell holds, for every
kind of yield, the cheapest (cost, audit), where the audit has one letter for each edit.
A kind is the pair of the first and last role, which is all that the grammar's binary
rules look at: two neighbouring spans give a new one if the last role of the first may
stand before the first role of the second.  A turn's own cell is closed under
insertions on both sides.  Spans are combined bottom-up, and every pass doubles their
length.  The kinds cover all that may stand inside a conversation, so each way to edit
a span is found at any of its splits, and one split is enough.

A long conversation is cut into blocks of neighbouring turns, which are parsed in
parallel before their cells are combined.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recontab.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_SHORT = 3  # for a turn that ends in the middle of a sentence and stays
ROLES = {"u": "user", "a": "assistant"}
NEIGHBOURS = {"su", "ua", "au"}
WHOLE = ("", "ua", "sa")  # kinds of a whole conversation
BLOCK_BITS = 12  # blocks have up to 4,096 turns
WHITE_SPACE = " \t\n\v\f\r"

Cell = dict[str, tuple[int, str]]

_one, _two = (COST[INSERT], INSERT), (2 * COST[INSERT], 2 * INSERT)
_INSERTED: Cell = {"": (0, ""), "uu": _one, "aa": _one, "ua": _two, "au": _two}


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for a, (cost_a, audit_a) in left.items():
        for b, (cost_b, audit_b) in right.items():
            if a and b and a[1] + b[0] not in NEIGHBOURS:
                continue
            kind = a[0] + b[1] if a and b else a or b
            found, best = (cost_a + cost_b, audit_a + audit_b), out.get(kind)
            if best is None or found < best:
                out[kind] = found
    return out


def _turn_cell(initial: str, fault: str) -> Cell:
    cell: Cell = {"": (COST[DELETE], DELETE)}
    if fault != "d":
        extra = CUT_SHORT if fault == "t" else 0
        cell |= {r + r: (COST[REROLE] + extra, REROLE) for r in ROLES}
        if initial in "sua":
            cell[initial * 2] = (COST[KEEP] + extra, KEEP)
    return combine(combine(_INSERTED, cell), _INSERTED)


_TURNS = {i + f: _turn_cell(i, f) for i in "suax" for f in "-td"}


def combined(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [combine(*cells[k:k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


def parse(turns: str) -> Cell:
    """The cell of turns that are written as two letters each: s, u, a or x for the role,
    then d if the turn must go, t if it is cut short, and - otherwise."""
    return combined([_TURNS[turns[k:k + 2]] for k in range(0, len(turns), 2)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """(cost, audit) of a whole conversation.  Of equally cheap audits, the first in ASCII order."""
    return min(cell[kind] for kind in WHOLE if kind in cell)


def _after(edit: str, initial: str, role: str) -> str:
    """The role that the next new turn gets."""
    if edit == DELETE:
        return role
    return "a" if (initial if edit == KEEP else role) == "u" else "u"


def _parse_blocks(batches):
    for batch in batches:
        cells = [parse(t.as_py()) for t in batch.column("turns")]
        yield pa.record_batch([*(batch.column(c) for c in ("conv_id", "block", "turns")), pa.array(
            [[{"kind": k, "cost": c, "audit": a} for k, (c, a) in cell.items()] for cell in cells], _CELL)],
            ["conv_id", "block", "turns", "cell"])


_CELL = pa.list_(pa.struct([("kind", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
_EDITS = pa.list_(pa.struct([("block", pa.int64()), ("edits", pa.string()), ("role", pa.string())]))


def _finish(batches):
    """Blocks of each conversation -> its cheapest edits, and what each block needs to apply them."""
    for batch in batches:
        costs, audits, illegal, shares = [], [], [], []
        for blocks in batch.column("blocks").to_pylist():
            blocks.sort(key=lambda b: b["block"])
            cost, audit = cheapest(combined([{c["kind"]: (c["cost"], c["audit"]) for c in b["cell"]} for b in blocks]))
            initials = "".join(b["turns"][::2] for b in blocks)
            share, at, role = [], 0, "u"
            for b in blocks:
                begin, first, turns = at, role, iter(b["turns"][::2])
                left = len(b["turns"]) // 2
                while at < len(audit) and (left or b is blocks[-1]):
                    inserted = audit[at] == INSERT
                    role = _after(audit[at], "" if inserted else next(turns), role)
                    left -= not inserted
                    at += 1
                share.append({"block": b["block"], "edits": audit[begin:at], "role": first})
            costs.append(cost)
            audits.append(audit)
            illegal.append(sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:])))
            shares.append(share)
        yield pa.record_batch([batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                               pa.array(audits, pa.string()), pa.array(shares, _EDITS)],
                              ["conv_id", "illegal", "cost", "audit", "shares"])


def _apply(batches):
    """Blocks with their edits -> (row, part, edit, role) for each edit, in the order (row, part)."""
    for batch in batches:
        out = []
        for rows, turns, edits, role in zip(*(batch.column(c).to_pylist() for c in ("rows", "turns", "edits", "role"))):
            k = 0
            for part, edit in enumerate(edits):
                initial = "" if edit == INSERT else turns[2 * k]
                out.append((rows[min(k, len(rows) - 1)], part, edit, ROLES[role] if edit in (REROLE, INSERT) else None))
                role = _after(edit, initial, role)
                k += edit != INSERT
        yield pa.record_batch([pa.array([x[k] for x in out], t) for k, t in enumerate(
            (pa.int64(), pa.int32(), pa.string(), pa.string()))], ["row", "part", "edit", "new_role"])


def _same(a: DataFrame, b: DataFrame, key: str = "conv_id") -> Column:
    return a[key].eqNullSafe(b[key])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with a ``row`` number in the order of their conversation and turn (null first),
    and the first ``fault`` of each: blank, duplicate, truncated or null."""
    size = F.coalesce(F.octet_length("role").cast("string"), F.lit("-"))
    mark = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), size, "role", "text"), 256)
    order = ("conv_id", "turn", "mark")
    rows = stored(turns.select("conv_id", "turn", "role", "text", mark.alias("mark")).repartitionByRange(*order)
                  .sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "ordered-turns")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    first = rows.groupBy("mark").agg(F.min("row").alias("first"))
    return rows.join(first, "mark").select(
        "row", "conv_id", "turn", "role", "text",
        F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("row") > F.col("first"), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated").alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired turns, reports) of conversations (conv_id, turn, role, text).

    The repaired turns have conv_id, role, text, edit, and row and part, which give their
    order.  A report counts a conversation's faults, missing turn numbers and neighbouring
    roles that may not stand together, and has the cost and the letters of its edits.

    Turns with the same number are ordered by a hash of their role and text.  Null texts are
    blank, a null role is like an unknown one, and rows with a null conv_id form one
    conversation.  Other columns are not read.  An empty table gives empty results."""
    rows = stored(ordered_turns(turns), "judged-turns")
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"),
                    F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNull(), "-").otherwise("d"))
    groups = (rows.groupBy("conv_id", F.shiftright("row", BLOCK_BITS).alias("part"))
              .agg(F.min("row").alias("block"), F.sort_array(F.collect_list(F.struct("row", code.alias("code")))).alias("t")))
    blocks = stored(groups.select("conv_id", "block", F.col("t.row").alias("rows"), F.array_join("t.code", "").alias("turns")),
                    "turn-blocks")
    cells = blocks.select("conv_id", "block", "turns").mapInArrow(
        _parse_blocks, "conv_id long, block long, turns string, cell array<struct<kind:string,cost:long,audit:string>>")
    edited = stored(cells.groupBy("conv_id").agg(F.collect_list(F.struct("block", "turns", "cell")).alias("blocks")).mapInArrow(
        _finish, "conv_id long, illegal long, cost long, audit string, "
                 "shares array<struct<block:long,edits:string,role:string>>"), "conversation-edits")
    edits = (edited.select(F.explode("shares").alias("s")).select("s.*").join(blocks, "block")
             .select("rows", "turns", "edits", "role").mapInArrow(_apply, "row long, part int, edit string, new_role string"))
    new = F.col("edit") == INSERT
    repaired = (edits.where(F.col("edit") != DELETE).join(rows, "row").select(
        "conv_id", "row", "part", "edit", F.coalesce("new_role", "role").alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text")))
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = rows.groupBy("conv_id").agg(gaps.alias("gaps"), *count.values())
    reports = counts.join(edited, _same(counts, edited)).select(
        counts["conv_id"], "gaps", *count, "illegal", "cost", "audit")
    return repaired, reports


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``.  A digest can only be
    made in order, so the turns of a conversation stream through one task, which holds
    none of them."""

    def run(batches):
        now, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role or ''}:{text or ''}".encode())
            yield _digest_batch(done)
        yield _digest_batch([] if digest is None else [(now, digest.hexdigest())])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "row", "part")
            .select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                           ["conv_id", "sha256"])


def repair_reports(turns: DataFrame) -> DataFrame:
    """The report of every conversation with the digest of its repaired turns."""
    repaired, reports = repair(turns)
    found = digests(repaired)
    return reports.join(found, _same(reports, found), "left").select(
        reports["conv_id"], *reports.columns[1:],
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
