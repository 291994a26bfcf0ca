"""Rent requests admitted in order against membership, a holding cap and stock.

A request depends on earlier *accepted* requests of the same member (units
held, the rental opened that day, the games already in it, its invoices) and
of the same game (stock left).  A running sum is wrong because a refused
request uses no capacity, and the two dependencies interlock, so the batch
is settled by alternating two folds until nothing changes:

1. every request starts with ``stock_ok = true``;
2. a fold per member, in order, decides every check except stock, changing
   the member's state only where the request passes everything and its
   ``stock_ok`` holds;
3. a fold per game, in order, recomputes ``stock_ok``, lowering stock only
   where the member fold passed the request and stock suffices;
4. members with a changed ``stock_ok`` are folded again, then games with a
   request that these members now pass or no longer pass, until nothing changes.

Each round settles at least the earliest unsettled request, so the fixed
point equals handling requests one at a time.  Each fold is a shuffle on its
key followed by a streaming ``mapInArrow`` over partitions sorted by (key,
order), so memory per task stays bounded whatever a key's share.  Requests
without a member never change state and are decided without the member fold.
Every round stores what it changed, not all requests.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludotheque.operators.ids import assign_ids, block_of, next_id, split_points
from ludotheque.operators.rentals import is_open, open_units_by_user
from ludotheque.schema import DEFAULT_RENTAL_DAYS, MAX_INVOICES_PER_RENTAL, MAX_UNITS_HELD
from ludotheque.session import checkpoint_dir, materialize, spread

ORDER = ["o1", "o2"]


@dataclass
class RentRun:
    outcomes: DataFrame      # o1, o2, user_id, game_id, outcome, line_price, due_date, invoice_amount, rental_id
    new_rentals: DataFrame   # rental_id, user_id
    new_lines: DataFrame     # rental_lines rows
    games: DataFrame         # games with stock lowered
    new_invoices: DataFrame  # invoices rows
    rounds: int


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Normalise a request table to the engine's columns.  Expected columns:
    o1, o2 (order), user_id, game_id, quantity, today; optional pre_code,
    post_code (codes decided before the engine) and strict_stock (stock must
    be known and positive, reported as OUT_OF_STOCK ahead of post_code)."""
    cols = set(requests.columns)
    out = requests
    if "pre_code" not in cols:
        out = out.withColumn("pre_code", F.lit(None).cast("string"))
    if "post_code" not in cols:
        out = out.withColumn("post_code", F.lit(None).cast("string"))
    if "strict_stock" not in cols:
        out = out.withColumn("strict_stock", F.lit(False))
    return out.select("o1", "o2", "user_id", "game_id", F.col("quantity").cast("int").alias("quantity"),
                      "today", "pre_code", "post_code", "strict_stock")


def _snapshot_context(users: DataFrame, games: DataFrame, rentals: DataFrame, lines: DataFrame,
                      invoices: DataFrame, req: DataFrame) -> DataFrame:
    """Attach to each request what the snapshot says about its member, its
    game and the member's rental opened on the request's day."""
    held = open_units_by_user(spread(rentals), lines).withColumnRenamed("open_units", "held0")
    days = req.filter(F.col("user_id").isNotNull()).select("user_id", "today").distinct()
    open_lines = lines.filter(is_open()).distinct()
    started = (open_lines.select("rental_id", F.col("start_date").alias("today")).distinct()
               .join(spread(rentals.filter(F.col("user_id").isNotNull())), "rental_id")
               .join(spread(days), ["user_id", "today"], "left_semi")
               .groupBy("user_id", "today").agg(F.min("rental_id").alias("sd_rental")))
    rental_ids = started.select(F.col("sd_rental").alias("rental_id")).distinct()
    games_in = (lines.join(spread(rental_ids), "rental_id", "left_semi").groupBy("rental_id")
                .agg(F.collect_set("game_id").alias("sd_games")))
    open_sum = (open_lines.join(spread(rental_ids), "rental_id", "left_semi").groupBy("rental_id")
                .agg(F.sum("line_price").alias("sd_sum"), F.count("line_price").alias("sd_cnt")))
    inv = (invoices.join(spread(rental_ids), "rental_id", "left_semi").groupBy("rental_id")
           .agg(F.count(F.lit(1)).alias("sd_inv")))
    same_day = (started.join(spread(games_in), F.col("sd_rental") == games_in["rental_id"], "left").drop("rental_id")
                .join(spread(open_sum), F.col("sd_rental") == open_sum["rental_id"], "left").drop("rental_id")
                .join(spread(inv), F.col("sd_rental") == inv["rental_id"], "left").drop("rental_id"))
    g = games.select("game_id", F.lit(True).alias("game_known"), "daily_price",
                     F.col("stock").alias("stock0"))
    u = users.select("user_id", "is_active")
    return (req.join(spread(u), "user_id", "left").join(spread(g), "game_id", "left")
            .join(spread(held), "user_id", "left").join(spread(same_day), ["user_id", "today"], "left")
            .select(*req.columns, "is_active", F.coalesce("game_known", F.lit(False)).alias("game_known"),
                    "daily_price", "stock0", F.coalesce("held0", F.lit(0)).cast("long").alias("held0"),
                    "sd_rental", F.coalesce("sd_games", F.array().cast("array<bigint>")).alias("sd_games"),
                    "sd_sum", F.coalesce("sd_cnt", F.lit(0)).cast("long").alias("sd_cnt"),
                    F.coalesce("sd_inv", F.lit(0)).cast("long").alias("sd_inv")))


# ---------------------------------------------------------------- folds

USER_FOLD_SCHEMA = T.StructType([
    T.StructField("o1", T.LongType()), T.StructField("o2", T.LongType()),
    T.StructField("user_pass", T.BooleanType()), T.StructField("outcome", T.StringType()),
    T.StructField("line_price", T.DoubleType()), T.StructField("invoice_amount", T.DoubleType()),
    T.StructField("rental_id", T.LongType()), T.StructField("new_rental", T.BooleanType()),
    T.StructField("invoiced", T.BooleanType()),
])
_USER_ARROW = pa.schema([("o1", pa.int64()), ("o2", pa.int64()), ("user_pass", pa.bool_()),
                         ("outcome", pa.string()), ("line_price", pa.float64()),
                         ("invoice_amount", pa.float64()), ("rental_id", pa.int64()),
                         ("new_rental", pa.bool_()), ("invoiced", pa.bool_())])

GAME_FOLD_SCHEMA = T.StructType([
    T.StructField("o1", T.LongType()), T.StructField("o2", T.LongType()),
    T.StructField("stock_ok", T.BooleanType()), T.StructField("changed", T.BooleanType())])
_GAME_ARROW = pa.schema([("o1", pa.int64()), ("o2", pa.int64()), ("stock_ok", pa.bool_()),
                         ("changed", pa.bool_())])


def _code(r, stock_ok, over, inactive, dup):
    """First failing check in the shop's order, or None."""
    if r["pre_code"] is not None:
        return r["pre_code"]
    if r["strict_stock"] and not stock_ok:
        return "OUT_OF_STOCK"
    if r["post_code"] is not None:
        return r["post_code"]
    q = r["quantity"]
    if q is None or q < 1:
        return "INVALID_QUANTITY"
    if r["is_active"] is False:
        return "NOT_MEMBER"
    if over:
        return "OVER_LIMIT"
    if not stock_ok:
        return "INSUFFICIENT_STOCK"
    if inactive:
        return "INACTIVE_USER"
    if not r["game_known"]:
        return "UNKNOWN_GAME"
    if dup:
        return "DUPLICATE_LINE"
    return None


def _user_fold(batches, cap: int, days: int, max_invoices: int):
    fields = ("user_id", "o1", "o2", "game_id", "quantity", "today", "pre_code", "post_code",
              "strict_stock", "is_active", "game_known", "daily_price", "held0", "sd_rental",
              "sd_games", "sd_sum", "sd_cnt", "sd_inv", "stock_ok")
    out = {n: [] for n in _USER_ARROW.names}
    cur_user, held, rentals = object(), 0, {}
    for batch in batches:
        cols = {n: batch.column(n).to_pylist() for n in fields}
        for i in range(batch.num_rows):
            r = {n: cols[n][i] for n in fields}
            if r["user_id"] != cur_user:
                cur_user, held, rentals = r["user_id"], r["held0"], {}
            day = r["today"]
            d = rentals.get(day)
            if d is None and r["sd_rental"] is not None:
                d = {"rental": r["sd_rental"], "new": False, "games": set(r["sd_games"]),
                     "inv": r["sd_inv"], "sum": r["sd_sum"], "cnt": r["sd_cnt"]}
                rentals[day] = d
            q = r["quantity"]
            valid_q = q is not None and q >= 1
            over = valid_q and q + held > cap
            inactive = d is None and r["is_active"] is not True
            dup = d is not None and r["game_id"] in d["games"]
            stock_ok = r["stock_ok"]
            code = _code(r, stock_ok, over, inactive, dup)
            user_pass = code is None or (code in ("INSUFFICIENT_STOCK", "OUT_OF_STOCK")
                                         and _code(r, True, over, inactive, dup) is None)
            line_price = amount = rental_id = None
            new_rental = invoiced = False
            if code is None:
                held += q
                if d is None:
                    d = {"rental": None, "new": True, "games": set(), "inv": 0, "sum": None, "cnt": 0}
                    rentals[day] = d
                d["games"].add(r["game_id"])
                dp = r["daily_price"]
                line_price = None if dp is None else dp * float(q) * float(days)
                if line_price is not None:
                    d["sum"] = line_price if d["sum"] is None else d["sum"] + line_price
                    d["cnt"] += 1
                rental_id, new_rental = d["rental"], d["new"]
                if d["inv"] >= max_invoices:
                    code = "ACCEPTED_NO_INVOICE"
                else:
                    d["inv"] += 1
                    invoiced = True
                    amount = d["sum"] if d["cnt"] > 0 else None
                    code = "ACCEPTED"
            out["o1"].append(r["o1"])
            out["o2"].append(r["o2"])
            out["user_pass"].append(user_pass)
            out["outcome"].append(code)
            out["line_price"].append(line_price)
            out["invoice_amount"].append(amount)
            out["rental_id"].append(rental_id)
            out["new_rental"].append(new_rental)
            out["invoiced"].append(invoiced)
        if len(out["o1"]) >= 8192:
            yield pa.RecordBatch.from_pydict(out, schema=_USER_ARROW)
            out = {n: [] for n in _USER_ARROW.names}
    if out["o1"]:
        yield pa.RecordBatch.from_pydict(out, schema=_USER_ARROW)


def _run_user_fold(ctx: DataFrame, cap: int, days: int, max_inv: int,
                   hot: DataFrame, any_hot: bool) -> DataFrame:
    """The member fold over requests with their ``stock_ok``: ordinary members replayed whole in one streaming
    pass each; members in ``hot`` (when ``any_hot``) through the
    bounded-acceptance rounds."""
    members = (ctx.filter(F.col("user_id").isNotNull())
               .join(F.broadcast(hot.withColumn("_hot", F.lit(True))), "user_id", "left")
               .filter(F.col("_hot").isNull()).drop("_hot"))
    ordered = members.repartition("user_id").sortWithinPartitions("user_id", "o1", "o2")
    cold = ordered.mapInArrow(lambda it: _user_fold(it, cap, days, max_inv), USER_FOLD_SCHEMA)
    if not any_hot:
        return cold
    return cold.unionByName(_hot_member_fold(ctx, hot, cap, days, max_inv))


BLOCK_TABLE_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("_blk", T.LongType()),
    T.StructField("sumq", T.LongType()), T.StructField("table", T.ArrayType(T.LongType()))])
_BLOCK_TABLE_ARROW = pa.schema([("game_id", pa.int64()), ("_blk", pa.int64()), ("sumq", pa.int64()),
                                ("table", pa.list_(pa.int64()))])
ENTRY_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("_blk", T.LongType()),
    T.StructField("r_in", T.LongType())])
_ENTRY_ARROW = pa.schema([("game_id", pa.int64()), ("_blk", pa.int64()), ("r_in", pa.int64())])


ACCEPTED_ENTRY = ("struct<o1:bigint,o2:bigint,today:date,game_id:bigint,quantity:int,"
                  "line_price:double>")


def _hot_member_fold(ctx: DataFrame, hot: DataFrame, cap: int, days: int, max_invoices: int) -> DataFrame:
    """The member fold for members with very many requests, without putting
    a member in one task.

    A member's state changes only when a request is accepted, and every
    acceptance adds at least one unit to the units held, so a member has at
    most ``cap`` acceptances in a batch.  Each round finds, for every hot
    member, the first request after its last acceptance that passes every
    check under the current state: one filter and one per-member minimum,
    combined map-side.  The state (units held and the accepted lines, at most
    ``cap``) is one small row per hot member, broadcast; their number is
    bounded by requests / threshold.  Every request's outcome then follows
    from the acceptances before it, with array expressions.
    """
    rows = ctx.join(F.broadcast(hot), "user_id")
    q = F.col("quantity")
    dp = F.col("daily_price")
    static_ok = (F.col("pre_code").isNull() & F.col("post_code").isNull() & q.isNotNull() & (q >= 1)
                 & ~F.col("is_active").eqNullSafe(F.lit(False)) & F.col("game_known"))
    rows = rows.withColumn("_static_ok", static_ok).withColumn(
        "_lp", dp * q.cast("double") * F.lit(float(days)))
    state = (rows.groupBy("user_id").agg(F.first("held0").alias("held"))
             .withColumn("acc", F.array().cast(f"array<{ACCEPTED_ENTRY}>")))

    def before(acc_col):
        return F.filter(acc_col, lambda a: (a["o1"] < F.col("o1")) | (
            (a["o1"] == F.col("o1")) & (a["o2"] < F.col("o2"))))

    def same_day(acc_col):
        return F.filter(acc_col, lambda a: a["today"] == F.col("today"))

    def checks(held, acc_day):
        has_sd = F.col("sd_rental").isNotNull() | (F.size(acc_day) > 0)
        dup = (F.coalesce(F.array_contains("sd_games", F.col("game_id")), F.lit(False))
               | F.exists(acc_day, lambda a: a["game_id"] == F.col("game_id")))
        over = q + held > cap
        inactive = ~has_sd & ~F.col("is_active").eqNullSafe(F.lit(True))
        return over, inactive, dup

    while True:
        j = rows.join(F.broadcast(state), "user_id")
        last = F.aggregate("acc", F.struct(F.lit(-1).cast("long").alias("o1"),
                                           F.lit(-1).cast("long").alias("o2")),
                           lambda m, a: F.greatest(m, F.struct(a["o1"].alias("o1"), a["o2"].alias("o2"))))
        after = (F.col("o1") > last["o1"]) | ((F.col("o1") == last["o1"]) & (F.col("o2") > last["o2"]))
        over, inactive, dup = checks(F.col("held"), same_day(F.col("acc")))
        ok = F.col("_static_ok") & F.col("stock_ok") & after & ~over & ~inactive & ~dup
        nxt = (j.filter(ok).groupBy("user_id").agg(F.min(F.struct(
            "o1", "o2", "today", "game_id", "quantity", F.col("_lp").alias("line_price"))).alias("_next")))
        nxt = materialize(nxt, "rent-member-round")
        if nxt.limit(1).count() == 0:
            break
        grown = (state.join(nxt, "user_id", "left")
                 .select("user_id",
                         (F.col("held") + F.coalesce(F.col("_next.quantity"), F.lit(0))).alias("held"),
                         F.when(F.col("_next").isNull(), F.col("acc"))
                         .otherwise(F.concat("acc", F.array("_next"))).alias("acc")))
        state = materialize(grown, "rent-member-state")

    j = rows.join(F.broadcast(state.withColumnRenamed("held", "_held_end")), "user_id")
    j = j.withColumn("_before", before(F.col("acc")))
    held0 = F.col("held0")
    held_before = held0 + F.aggregate("_before", F.lit(0).cast("long"),
                                      lambda m, a: m + a["quantity"].cast("long"))
    day_before = same_day(F.col("_before"))
    over, inactive, dup = checks(held_before, day_before)
    stock = F.col("stock_ok")
    accepted = F.exists("acc", lambda a: (a["o1"] == F.col("o1")) & (a["o2"] == F.col("o2")))
    code = (F.when(F.col("pre_code").isNotNull(), F.col("pre_code"))
            .when(F.col("strict_stock") & ~stock, F.lit("OUT_OF_STOCK"))
            .when(F.col("post_code").isNotNull(), F.col("post_code"))
            .when(q.isNull() | (q < 1), F.lit("INVALID_QUANTITY"))
            .when(F.col("is_active").eqNullSafe(F.lit(False)), F.lit("NOT_MEMBER"))
            .when(over, F.lit("OVER_LIMIT"))
            .when(~stock, F.lit("INSUFFICIENT_STOCK"))
            .when(inactive, F.lit("INACTIVE_USER"))
            .when(~F.col("game_known"), F.lit("UNKNOWN_GAME"))
            .when(dup, F.lit("DUPLICATE_LINE")))
    user_pass = (F.col("_static_ok") & ~over & ~inactive & ~dup)
    invoiced = accepted & ((F.col("sd_inv") + F.size(day_before)) < max_invoices)
    prices = F.concat(F.transform(day_before, lambda a: a["line_price"]), F.array(F.col("_lp")))
    known = F.filter(prices, lambda x: x.isNotNull())
    open_sum = F.when((F.col("sd_cnt") == 0) & (F.size(known) == 0), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(F.col("sd_sum"), F.lit(0.0))
                   + F.aggregate(known, F.lit(0.0), lambda m, x: m + x))
    return j.select(
        *ORDER, user_pass.alias("user_pass"),
        F.when(accepted, F.when(invoiced, F.lit("ACCEPTED")).otherwise(F.lit("ACCEPTED_NO_INVOICE")))
        .otherwise(code).alias("outcome"),
        F.when(accepted, F.col("_lp")).alias("line_price"),
        F.when(invoiced, open_sum).alias("invoice_amount"),
        F.when(accepted, F.col("sd_rental")).alias("rental_id"),
        (accepted & F.col("sd_rental").isNull()).alias("new_rental"),
        invoiced.alias("invoiced"))


def hot_members(ctx: DataFrame, threshold: int) -> DataFrame:
    """Members with more than ``threshold`` requests in the batch."""
    return (ctx.filter(F.col("user_id").isNotNull()).groupBy("user_id").count()
            .filter(F.col("count") > threshold).select("user_id"))


def _consumes(q, p) -> bool:
    return bool(p) and q is not None and q >= 1


def _stock_ok(left, q, strict) -> bool:
    if left is None:
        return not strict
    if strict:
        return left >= 1 and (q is None or left >= q)
    return q is None or left >= q


def _block_tables(batches):
    """Per (game, block): where each possible entry stock ends after the
    block.  Entry values 0..K-1 are simulated together with numpy, where K is
    the smaller of stock + 1 and the block's total demand; any entry at or
    above the total demand accepts every request and ends lower by it."""
    import numpy as np

    fields = ("game_id", "_blk", "quantity", "stock0", "strict_stock", "user_pass")
    out = {n: [] for n in _BLOCK_TABLE_ARROW.names}
    group, rows = None, []

    def flush():
        gid, blk = group
        stock0 = rows[0][3]
        demand = sum(q for q, p, _s in ((r[2], r[5], r[4]) for r in rows) if _consumes(q, p))
        k = max(0, min(stock0 + 1, demand))
        r = np.arange(k, dtype=np.int64)
        for _g, _b, q, _s0, strict, p in rows:
            if not _consumes(q, p):
                continue
            ok = r >= q
            if strict:
                ok &= r >= 1
            r = np.where(ok, r - q, r)
        out["game_id"].append(gid)
        out["_blk"].append(blk)
        out["sumq"].append(demand)
        out["table"].append(r.tolist())

    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in fields]
        for row in zip(*cols):
            key = (row[0], row[1])
            if key != group:
                if group is not None:
                    flush()
                group, rows = key, []
            rows.append(row)
    if group is not None:
        flush()
    if out["game_id"]:
        yield pa.RecordBatch.from_pydict(out, schema=_BLOCK_TABLE_ARROW)


def _chain_tables(batches):
    """Per game, in block order: the stock each block starts with."""
    out = {n: [] for n in _ENTRY_ARROW.names}
    cur, left = object(), None
    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in ("game_id", "_blk", "sumq", "table", "stock0")]
        for gid, blk, demand, table, stock0 in zip(*cols):
            if gid != cur:
                cur, left = gid, stock0
            out["game_id"].append(gid)
            out["_blk"].append(blk)
            out["r_in"].append(left)
            if 0 <= left < len(table):
                left = table[left]
            elif left >= demand:
                left -= demand
    if out["game_id"]:
        yield pa.RecordBatch.from_pydict(out, schema=_ENTRY_ARROW)


def _game_fold(batches):
    """Replay each game's (or each block's) requests in order from its entry
    stock ``r_in``: the verdict per request, flagged when it changed."""
    fields = ("game_id", "_blk", "o1", "o2", "quantity", "r_in", "strict_stock", "user_pass",
              "stock_ok")
    out = {n: [] for n in _GAME_ARROW.names}
    cur, left = object(), None
    for batch in batches:
        cols = {n: batch.column(n).to_pylist() for n in fields}
        for i in range(batch.num_rows):
            key = (cols["game_id"][i], cols["_blk"][i])
            if key != cur:
                cur, left = key, cols["r_in"][i]
            q, strict = cols["quantity"][i], cols["strict_stock"][i]
            ok = _stock_ok(left, q, strict)
            if ok and _consumes(q, cols["user_pass"][i]):
                left -= q
            out["o1"].append(cols["o1"][i])
            out["o2"].append(cols["o2"][i])
            out["stock_ok"].append(ok)
            out["changed"].append(ok != cols["stock_ok"][i])
        if len(out["o1"]) >= 8192:
            yield pa.RecordBatch.from_pydict(out, schema=_GAME_ARROW)
            out = {n: [] for n in _GAME_ARROW.names}
    if out["o1"]:
        yield pa.RecordBatch.from_pydict(out, schema=_GAME_ARROW)


_FOLD_COLUMNS = ["game_id", "_blk", *ORDER, "quantity", "r_in", "strict_stock", "user_pass", "stock_ok"]


def _run_game_fold(ctx: DataFrame, hot_games: DataFrame, any_hot: bool, points: list) -> DataFrame:
    """New stock verdicts for requests with ``user_pass`` and ``stock_ok``, each flagged when it
    differs from ``stock_ok``.

    Ordinary games are replayed whole, one game per group.  Games in
    ``hot_games`` are cut into blocks at the split ``points`` of the order: every
    block computes where each possible entry stock ends (in parallel), the
    small per-block tables are chained per game to find each block's entry
    stock, and the blocks are then replayed in parallel.
    """
    tracked = F.col("game_known") & F.col("stock0").isNotNull()
    fixed_ok = ~F.col("strict_stock")
    fixed = ctx.filter(~tracked).select(*ORDER, fixed_ok.alias("stock_ok"),
                                      (fixed_ok != F.col("stock_ok")).alias("changed"))
    live = ctx.filter(tracked)
    if any_hot:
        live = live.join(hot_games.withColumn("_hot", F.lit(True)), "game_id", "left")
    cold = ((live.filter(F.col("_hot").isNull()) if any_hot else live)
            .withColumn("_blk", F.lit(0).cast("long")).withColumn("r_in", F.col("stock0").cast("long"))
            .repartition("game_id").sortWithinPartitions("game_id", *ORDER)
            .select(*_FOLD_COLUMNS).mapInArrow(_game_fold, GAME_FOLD_SCHEMA))
    if not any_hot:
        return cold.unionByName(fixed)
    hot = live.filter(F.col("_hot").isNotNull()).withColumn("_blk", block_of(F.col("o1"), points))
    tables = (hot.repartition("game_id", "_blk").sortWithinPartitions("game_id", "_blk", *ORDER)
              .select("game_id", "_blk", "quantity", F.col("stock0").cast("long").alias("stock0"),
                      "strict_stock", "user_pass")
              .mapInArrow(_block_tables, BLOCK_TABLE_SCHEMA))
    stock0 = hot.select("game_id", F.col("stock0").cast("long").alias("stock0")).distinct()
    entries = (tables.join(stock0, "game_id").repartition("game_id")
               .sortWithinPartitions("game_id", "_blk")
               .select("game_id", "_blk", "sumq", "table", "stock0")
               .mapInArrow(_chain_tables, ENTRY_SCHEMA))
    replayed = (hot.join(entries, ["game_id", "_blk"])
                .repartition("game_id", "_blk").sortWithinPartitions("game_id", "_blk", *ORDER)
                .select(*_FOLD_COLUMNS).mapInArrow(_game_fold, GAME_FOLD_SCHEMA))
    return cold.unionByName(replayed).unionByName(fixed)


def hot_games(ctx: DataFrame, threshold: int) -> DataFrame:
    """Games with more than ``threshold`` requests in the batch."""
    return (ctx.filter(F.col("game_id").isNotNull()).groupBy("game_id").count()
            .filter(F.col("count") > threshold).select("game_id"))


def _static_outcome(ctx: DataFrame, cap: int) -> DataFrame:
    """Outcome of requests without a member: never accepted."""
    r = ctx.filter(F.col("user_id").isNull())
    q = F.col("quantity")
    code = (F.when(F.col("pre_code").isNotNull(), F.col("pre_code"))
            .when(F.col("strict_stock") & ~F.col("stock_ok"), F.lit("OUT_OF_STOCK"))
            .when(F.col("post_code").isNotNull(), F.col("post_code"))
            .when(q.isNull() | (q < 1), F.lit("INVALID_QUANTITY"))
            .when(q > cap, F.lit("OVER_LIMIT"))
            .when(~F.col("stock_ok"), F.lit("INSUFFICIENT_STOCK"))
            .otherwise(F.lit("INACTIVE_USER")))
    return r.select(*ORDER, F.lit(False).alias("user_pass"), code.alias("outcome"),
                    F.lit(None).cast("double").alias("line_price"),
                    F.lit(None).cast("double").alias("invoice_amount"),
                    F.lit(None).cast("long").alias("rental_id"), F.lit(False).alias("new_rental"),
                    F.lit(False).alias("invoiced"))


def _turned(rows: DataFrame, verdict: str, turns: DataFrame) -> DataFrame:
    """``rows`` with ``verdict`` turned around once for each time ``turns`` names the request."""
    odd = turns.groupBy(*ORDER).agg((F.count(F.lit(1)) % 2 == 1).alias("_odd"))
    return (rows.join(spread(odd), ORDER, "left")
            .withColumn(verdict, F.col(verdict) != F.coalesce("_odd", F.lit(False))).drop("_odd"))


def _of_changed(ctx: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """All requests of the members or games (``key``) that a changed request names."""
    return ctx.join(ctx.join(changes, ORDER, "left_semi").select(key).distinct(), key, "left_semi")


def _settle(ctx: DataFrame, fold_members, fold_games) -> tuple[DataFrame, DataFrame, int]:
    """Alternate both folds until no verdict changes.  After the first round, each fold reads
    only the members or games with a request whose verdict the other fold changed.

    Returns each member request's outcome, the requests whose stock verdict changed (once for
    each change, from true) and the number of rounds."""
    first = materialize(fold_members(ctx.withColumn("stock_ok", F.lit(True))), "rent-members")
    passes = first.select(*ORDER, "user_pass")

    def judged(rows: DataFrame) -> DataFrame:
        return rows.join(spread(passes), ORDER, "left").withColumn("user_pass", F.coalesce("user_pass", F.lit(False)))

    def new_turns(rows: DataFrame) -> DataFrame:
        return materialize(fold_games(rows).filter("changed").select(*ORDER), "rent-stock-changes")

    changed = new_turns(judged(ctx.withColumn("stock_ok", F.lit(True))))
    stock_turns, pass_turns, again, rounds = changed, changed.limit(0), None, 1
    while not changed.isEmpty():
        rounds += 1
        members = _turned(_of_changed(ctx.filter(F.col("user_id").isNotNull()), changed, "user_id")
                          .withColumn("stock_ok", F.lit(True)), "stock_ok", stock_turns)
        fold = materialize(fold_members(members).withColumn("round", F.lit(rounds)), "rent-members")
        again = fold if again is None else again.unionByName(fold)
        before = _turned(fold.select(*ORDER, F.col("user_pass").alias("now")).join(spread(passes), ORDER), "user_pass", pass_turns)
        moved = materialize(before.filter(F.col("now") != F.col("user_pass")).select(*ORDER), "rent-pass-changes")
        if moved.isEmpty():
            break
        pass_turns = pass_turns.unionByName(moved)
        games = _turned(judged(_of_changed(ctx, moved, "game_id")), "user_pass", pass_turns)
        changed = new_turns(_turned(games.withColumn("stock_ok", F.lit(True)), "stock_ok", stock_turns))
        stock_turns = stock_turns.unionByName(changed)
    if again is None:
        return first, stock_turns, rounds
    names = [c for c in first.columns if c not in ORDER]
    latest = again.groupBy(*ORDER).agg(F.max_by(F.struct(*names), "round").alias("last")).select(*ORDER, "last.*")
    return first.join(spread(again.select(*ORDER)), ORDER, "left_anti").unionByName(latest), stock_turns, rounds


def rent_batch(users: DataFrame, games: DataFrame, rentals: DataFrame, lines: DataFrame,
               invoices: DataFrame, requests: DataFrame, cap: int = MAX_UNITS_HELD,
               days: int = DEFAULT_RENTAL_DAYS, max_invoices: int = MAX_INVOICES_PER_RENTAL,
               hot_game_requests: int = 200_000,
               blocks: int = 256, hot_member_requests: int = 200_000) -> RentRun:
    """Admit requests in (o1, o2) order; see the module docstring.  Games
    with more than ``hot_game_requests`` requests have their stock replayed
    in ``blocks`` parallel blocks; members with more than
    ``hot_member_requests`` requests are folded in bounded rounds.

    Every round settles at least the first request still open in each chain of
    dependent ones, so rounds need no limit."""
    spark = requests.sparkSession
    checkpoint_dir(spark)
    req = prepare_requests(requests)
    ctx = materialize(_snapshot_context(users, games, rentals, lines, invoices, req), "rent-requests")
    hot = materialize(hot_games(ctx, hot_game_requests), "rent-hot-games")
    heavy = materialize(hot_members(ctx, hot_member_requests), "rent-hot-members")
    # at most (requests / hot_game_requests) hot games, so the list is small
    hot_rows = ctx.join(F.broadcast(hot), "game_id", "left_semi")
    any_hot, any_heavy = not hot.isEmpty(), not heavy.isEmpty()
    points = split_points(hot_rows, "o1", blocks) if any_hot else []
    outcomes, stock_turns, rounds = _settle(
        ctx, lambda rows: _run_user_fold(rows, cap, days, max_invoices, heavy, any_heavy),
        lambda rows: _run_game_fold(rows, hot, any_hot, points))
    alone = _turned(ctx.filter(F.col("user_id").isNull()).withColumn("stock_ok", F.lit(True)), "stock_ok", stock_turns)
    decided = materialize(outcomes.unionByName(_static_outcome(alone, cap)), "rent-decided")
    return _write_set(ctx, decided, games, rentals, invoices, days, rounds)


def _write_set(ctx: DataFrame, decided: DataFrame, games: DataFrame, rentals: DataFrame,
               invoices: DataFrame, days: int, rounds: int) -> RentRun:
    j = decided.join(spread(ctx.select(*ORDER, "user_id", "game_id", "quantity", "today")), ORDER)
    accepted = j.filter(F.col("outcome").isin("ACCEPTED", "ACCEPTED_NO_INVOICE"))
    created = (accepted.filter("new_rental").groupBy("user_id", "today")
               .agg(F.min("o1").alias("o1")))
    new_rentals = assign_ids(created, "o1", "rental_id", next_id(rentals, "rental_id"))
    placed = (accepted.join(spread(new_rentals.select("user_id", "today", F.col("rental_id").alias("_new_id"))),
                            ["user_id", "today"], "left")
              .withColumn("rental_id", F.when(F.col("new_rental"), F.col("_new_id"))
                          .otherwise(F.col("rental_id"))).drop("_new_id"))
    placed = materialize(placed, "rent-placed")
    due = F.date_add(F.col("today"), days)
    new_lines = placed.select("rental_id", "game_id", "quantity",
                              F.lit(days).cast("int").alias("duration_days"), "line_price",
                              F.col("today").alias("start_date"), due.alias("due_date"),
                              F.lit(None).cast("date").alias("returned_date"))
    taken = accepted.groupBy("game_id").agg(F.sum("quantity").alias("_taken"))
    new_games = (games.join(spread(taken), "game_id", "left")
                 .select("game_id", "name", "category", "daily_price",
                         F.when(F.col("_taken").isNull(), F.col("stock"))
                         .otherwise((F.col("stock") - F.col("_taken")).cast("int")).alias("stock")))
    new_invoices = assign_ids(placed.filter("invoiced"), "o1", "invoice_id", next_id(invoices, "invoice_id"),
                              then=["o2"]).select(
        "invoice_id", "rental_id", F.col("today").alias("invoice_date"),
        F.col("invoice_amount").alias("amount"))
    outcomes = (j.join(spread(placed.select(*ORDER, F.col("rental_id").alias("_rid"))), ORDER, "left")
                .select(*ORDER, "user_id", "game_id", "outcome", "line_price",
                        F.when(F.col("outcome").isin("ACCEPTED", "ACCEPTED_NO_INVOICE"), due)
                        .alias("due_date"), "invoice_amount", F.col("_rid").alias("rental_id")))
    return RentRun(outcomes, new_rentals.select("rental_id", "user_id"), new_lines, new_games,
                   new_invoices, rounds)


def rent_eligibility(users: DataFrame, games: DataFrame, rentals: DataFrame, lines: DataFrame,
                     requests: DataFrame, cap: int = MAX_UNITS_HELD) -> DataFrame:
    """Dry run: each request judged alone against the snapshot."""
    held = open_units_by_user(rentals, lines)
    j = (requests.join(users.select("user_id", "is_active"), "user_id", "left")
         .join(games.select("game_id", "stock"), "game_id", "left")
         .join(held, "user_id", "left"))
    h = F.coalesce("open_units", F.lit(0)).cast("long")
    outcome = (F.when(F.col("is_active").eqNullSafe(F.lit(False)), F.lit("NOT_MEMBER"))
               .when(h + F.col("quantity") > cap, F.lit("OVER_LIMIT"))
               .when(F.col("stock") < F.col("quantity"), F.lit("INSUFFICIENT_STOCK"))
               .otherwise(F.lit("ACCEPTED")))
    return j.select("seq", h.alias("held_units"), outcome.alias("outcome"))


def rent_requests_frame(rent_requests: DataFrame) -> DataFrame:
    """rent_requests in the engine's shape."""
    return rent_requests.select(F.col("seq").alias("o1"), F.lit(0).cast("long").alias("o2"),
                                "user_id", "game_id", "quantity", F.col("request_date").alias("today"))


