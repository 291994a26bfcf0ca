"""Shopping carts: stored browser snapshots, checkout tokens, charge records
and the replay of cart action logs.

Snapshots and tokens are handled row by row with Spark's JSON reader and
higher-order array functions, so no shuffle is needed.

Replaying the action log is a sequential fold per cart.  Every clear,
checkout, login and logout empties the cart, so the log of a cart splits into
independent segments that each start from an empty cart.  Segments are found
with a blocked running max (``running_by_key``), then each segment is folded
in sequence order by ``mapInArrow`` over partitions sorted by (cart, segment,
seq).  The fold streams through Arrow batches with a state of at most five
items, so no segment is ever held in memory whole.

A cart that is seldom emptied has long segments.  These are cut into parts that
are folded side by side, at first as if the cart were empty at the start of
each.  Once a cart has been empty, or has the same items again, what it held
before no longer matters, so most parts end right already; those that began
with other items than the part before them left are folded again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ludotheque.functions import text as X
from ludotheque.operators.ids import running_by_key, split_points
from ludotheque.schema import CHARGE_CURRENCY, DEFAULT_RENTAL_DAYS, MAX_CART_UNITS
from ludotheque.session import materialize

# ---------------------------------------------------------------- snapshots

SNAPSHOT_ITEM = "array<struct<id:string,name:string,price:double,quantity:int,maxStock:int>>"


def snapshot_status(cart_json: Column) -> Column:
    """'empty' for a missing snapshot, 'ok' for a JSON array of objects,
    'rejected' otherwise.

    The JSON reader stops after the first value, so the text is read once
    inside an array and once inside an object: text after its end breaks one
    of the two, or makes a second element."""
    strict = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    in_array = F.from_json(F.concat(F.lit("["), cart_json, F.lit("]")), "array<array<map<string,string>>>", strict)
    in_object = F.from_json(F.concat(F.lit('{"cart":'), cart_json, F.lit("}")), "cart array<map<string,string>>", strict)
    well_formed = ((F.size(in_array) == 1) & F.forall(in_array[0], lambda e: e.isNotNull())
                   & F.forall(in_object["cart"], lambda e: e.isNotNull()))
    return (F.when(cart_json.isNull(), F.lit("empty"))
            .when(F.coalesce(well_formed, F.lit(False)), F.lit("ok")).otherwise(F.lit("rejected")))


def snapshot_carts(checkouts: DataFrame) -> DataFrame:
    """(seq, items) for every null or well-formed snapshot; ``items`` keeps
    the stored string ids."""
    status = snapshot_status(F.col("cart_json"))
    items = F.when(F.col("cart_json").isNull(), F.array().cast(SNAPSHOT_ITEM)) \
        .otherwise(F.from_json(F.col("cart_json"), SNAPSHOT_ITEM))
    return (checkouts.select("seq", "cart_json", status.alias("_status"))
            .filter(F.col("_status") != "rejected")
            .select("seq", items.alias("items")))


def rejected_snapshots(checkouts: DataFrame) -> DataFrame:
    """seq of snapshots that are not a JSON array of objects."""
    return checkouts.filter(snapshot_status(F.col("cart_json")) == "rejected").select("seq")


def snapshot_items(checkouts: DataFrame) -> DataFrame:
    """One typed row per item of every readable snapshot."""
    carts = snapshot_carts(checkouts)
    exploded = carts.select("seq", F.posexplode("items").alias("pos", "it"))
    return exploded.select(
        "seq", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("it.id").try_cast("bigint").alias("id"), F.col("it.name").alias("name"),
        F.col("it.price").alias("price"), F.col("it.quantity").alias("quantity"),
        F.col("it.maxStock").alias("max_stock"))


def snapshot_json(checkouts: DataFrame) -> DataFrame:
    """Every readable snapshot written back as JSON text, with the ids as they
    were stored; an empty or missing cart is an empty array."""
    return snapshot_carts(checkouts).select("seq", F.to_json("items").alias("cart_json"))


def cart_item_count(checkouts: DataFrame) -> DataFrame:
    """Units per snapshot as the cart badge counts them."""
    carts = snapshot_carts(checkouts)
    units = F.aggregate("items", F.lit(0).cast("long"),
                        lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("long"))
    return carts.select("seq", units.alias("units"))


def cart_total(checkouts: DataFrame) -> DataFrame:
    """Sum of price × quantity per snapshot, in item order, unrounded."""
    carts = snapshot_carts(checkouts)
    total = F.aggregate("items", F.lit(0.0), lambda acc, x: acc + F.coalesce(
        x["price"] * x["quantity"].cast("double"), F.lit(0.0)))
    return carts.select("seq", total.alias("total"))


def cart_total_rounded(checkouts: DataFrame) -> DataFrame:
    """Total as the cart page shows it: each line rounded to cents, summed in
    item order, the sum rounded again."""
    carts = snapshot_carts(checkouts)
    total = F.aggregate("items", F.lit(0.0), lambda acc, x: acc + F.coalesce(
        X.round_cents_half_away(x["price"] * x["quantity"].cast("double")), F.lit(0.0)))
    rounded = X.round_cents_half_away(total)
    return carts.select("seq", rounded.alias("total_rounded")).select(
        "seq", "total_rounded",
        F.concat(X.two_decimals(F.col("total_rounded")), F.lit(" $")).alias("total_text"))


def _null_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def encode_checkout_items(checkouts: DataFrame, days: int = 1) -> DataFrame:
    """Snapshot items as the 'id:name:price:quantity' tokens checkout posts,
    with price × days."""
    carts = snapshot_carts(checkouts)
    exploded = carts.select("seq", F.posexplode("items").alias("pos", "it"))
    price = X.js_number_text(F.col("it.price") * F.lit(float(days)))
    token = F.concat_ws(":", _null_text(F.col("it.id")), _null_text(F.col("it.name")),
                        _null_text(price), _null_text(F.col("it.quantity").cast("string")))
    return exploded.select("seq", (F.col("pos") + 1).cast("int").alias("position"),
                           token.alias("token"))


# ---------------------------------------------------------------- checkout tokens

_INT = r"^\s*[+-]?[0-9]+\s*$"
_DEC = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _token_ok(p: Column) -> Column:
    return (p[0].rlike(_INT) & p[2].rlike(_DEC) & p[3].rlike(_INT)
            & F.trim(p[0]).try_cast("bigint").isNotNull()
            & F.trim(p[3]).try_cast("int").isNotNull())


def checkout_codes(checkouts: DataFrame) -> DataFrame:
    """Per cart checkout (null game_id): the token split, the count of dropped
    tokens and the rejection code (EMPTY_CART, BAD_NUMBER, NO_VALID_ITEMS or
    null)."""
    parts = F.transform("items", lambda t: F.split(t, ":", -1))
    kept = F.filter("_parts", lambda p: F.size(p) == 4)
    c = (checkouts.filter(F.col("game_id").isNull())
         .withColumn("_parts", parts).withColumn("_kept", kept))
    n_items = F.coalesce(F.size("items"), F.lit(0))
    dropped = (F.size("items") - F.size("_kept")).cast("int")
    bad = F.exists("_kept", lambda p: ~_token_ok(p))
    code = (F.when(F.col("items").isNull() | (n_items == 0), F.lit("EMPTY_CART"))
            .when(bad, F.lit("BAD_NUMBER"))
            .when(F.size("_kept") == 0, F.lit("NO_VALID_ITEMS")))
    return c.withColumn("tokens_dropped", F.when(F.col("items").isNull(), F.lit(0))
                        .otherwise(dropped)).withColumn("code", code)


def parse_checkout_items(checkouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed items of accepted cart checkouts, and the rejected checkouts
    (seq, code, tokens_dropped)."""
    coded = checkout_codes(checkouts)
    rejected = coded.filter(F.col("code").isNotNull()).select("seq", "code", "tokens_dropped")
    good = coded.filter(F.col("code").isNull())
    exploded = good.select("seq", F.posexplode("_parts").alias("pos", "p")).filter(F.size("p") == 4)
    items = exploded.select(
        "seq", (F.col("pos") + 1).cast("int").alias("position"),
        F.trim(F.col("p")[0]).cast("bigint").alias("id"), F.col("p")[1].alias("name"),
        F.trim(F.col("p")[2]).cast("double").alias("price"),
        F.trim(F.col("p")[3]).cast("int").alias("quantity"))
    return items, rejected


def pending_purchases(items: DataFrame) -> DataFrame:
    """Per checkout, its items reduced to (id, quantity) pairs in item order:
    what is kept while the card payment is pending."""
    packed = items.groupBy("seq").agg(F.sort_array(F.collect_list(
        F.struct("position", "id", "quantity"))).alias("_items"))
    return packed.select("seq", F.transform("_items", lambda i: F.struct(
        i["id"].alias("id"), i["quantity"].alias("quantity"))).alias("items"))


def charge_line_items(items: DataFrame) -> DataFrame:
    """Card-payment charge records: price in whole cents, truncated; null for a
    price beyond what a whole number of cents can hold."""
    return items.select("seq", "position", F.lit(CHARGE_CURRENCY).alias("currency"),
                        F.col("name").alias("product_name"),
                        (F.col("price") * F.lit(100.0)).try_cast("bigint").alias("unit_amount"),
                        "quantity")


def charge_gaps(items: DataFrame, games: DataFrame) -> DataFrame:
    """What each cart was charged at the prices its browser sent, in whole cents, beside what the
    catalogue bills for the rental."""
    priced, quantity = F.col("daily_price").isNotNull(), F.col("quantity")
    cents = F.col("price") * 100
    catalogue = games.select(F.col("game_id").alias("id"), "daily_price")
    return items.join(catalogue, "id", "left").groupBy("seq").agg(
        (F.coalesce(F.sum(F.when(priced, (cents - cents % 1) * quantity)), F.lit(0.0)) / 100).alias("charged"),
        F.coalesce(F.sum(F.when(priced, F.col("daily_price") * quantity * DEFAULT_RENTAL_DAYS)), F.lit(0.0)).alias("billed"),
        F.count_if(priced & (F.col("price") != F.col("daily_price"))).alias("stale_items"),
        F.count_if(~priced).alias("unpriced_items"))


# ---------------------------------------------------------------- cart replay

RESET_ACTIONS = ("clear", "checkout", "login", "logout")
SESSION_ACTIONS = ("login", "logout")
_NO_SEGMENT = -(1 << 63)
#: Events of a cart without an emptying action between them that one task folds in a row.
BUSY_EVENTS = 200_000
#: Times that parts are folded again before the rest of their segment is folded in one piece.
PART_ROUNDS = 6

FOLD_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("applied", T.BooleanType()),
    T.StructField("quantity_after", T.IntegerType()),
    T.StructField("removed_units", T.IntegerType()),
    T.StructField("items_cleared", T.IntegerType()),
    T.StructField("units_cleared", T.IntegerType()),
    T.StructField("units_after", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
])
_ARROW_SCHEMA = to_arrow_schema(FOLD_SCHEMA)

_EVENT = ["seq", "cart_id", "segment", "game_id", "name", "price", "stock", "action"]
_SEGMENT = ["cart_id", "segment"]
_PART = [*_SEGMENT, "part"]
#: What a cart holds between two parts, in the order of game_id.
_HELD = T.ArrayType(T.StructType([T.StructField("game_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
                                  T.StructField("stock", T.IntegerType()), T.StructField("name", T.StringType()),
                                  T.StructField("price", T.DoubleType())]))
_ENDS_SCHEMA = (T.StructType().add("cart_id", T.LongType()).add("segment", T.LongType()).add("part", T.IntegerType())
                .add("held", _HELD))


def normalized_actions(events: DataFrame) -> DataFrame:
    """Cart events with the action trimmed and lower-cased."""
    return events.select("seq", "cart_id", "game_id", "name", "price", "stock",
                         F.lower(X.utrim(F.col("action"))).alias("action"))


def seq_points(events: DataFrame, parts: int = 256) -> list:
    """Split points of the event sequence numbers, shared by every blocked
    running figure over the same log."""
    return split_points(events.select("seq"), "seq", parts)


def with_segments(events: DataFrame, points: list | None = None) -> DataFrame:
    """Attach ``segment``: the seq of the cart's latest emptying action
    strictly before the event (a fixed low value before the first)."""
    reset_seq = F.when(F.col("action").isin(*RESET_ACTIONS), F.col("seq"))
    seg = running_by_key(events, "cart_id", "seq", reset_seq, "max", False, "segment",
                         points=points)
    return seg.withColumn("segment", F.coalesce(F.col("segment"), F.lit(_NO_SEGMENT)))


class CartState:
    """One cart's contents: game_id -> [quantity, limit, name, price]."""

    __slots__ = ("items", "units", "cap")

    def __init__(self, cap: int = MAX_CART_UNITS, items: dict | None = None):
        self.items = items if items is not None else {}
        self.units = sum(v[0] for v in self.items.values())
        self.cap = cap

    def put(self, gid, quantity, stock, name, price) -> None:
        """Put an item back that the cart held before."""
        self.items[gid] = [quantity, stock, name, price]
        self.units += quantity

    def held(self) -> list[dict]:
        """The items, in the order of game_id."""
        return [{"game_id": gid, "quantity": quantity, "stock": stock, "name": name, "price": price}
                for gid, (quantity, stock, name, price) in sorted(self.items.items(), key=lambda i: (i[0] is not None, i[0]))]

    def total(self) -> float:
        return sum((v[3] or 0.0) * v[0] if v[3] is not None else 0.0 for v in self.items.values())

    def apply(self, action, gid, name, price, stock) -> dict:
        """Apply one normalised action; return the per-event results."""
        items = self.items
        row: dict = {}
        if action == "add":
            it = items.get(gid)
            if name is None:
                row["outcome"] = "UNKNOWN_GAME"
            elif stock is None or stock <= 0:
                row["outcome"] = "OUT_OF_STOCK"
            elif self.units >= self.cap:
                row["outcome"] = "CART_FULL"
            elif it is not None and it[0] >= stock:
                row["outcome"] = "STOCK_REACHED"
            else:
                row["outcome"] = "ACCEPTED"
                if it is None:
                    items[gid] = [1, stock, name, price]
                else:
                    it[0] += 1
                self.units += 1
            it = items.get(gid)
            row["quantity_after"] = 0 if it is None else it[0]
        elif action == "increment" or action == "decrement":
            it = items.get(gid)
            applied = False
            if it is not None:
                if action == "increment":
                    if self.units < self.cap and it[0] < it[1]:
                        it[0] += 1
                        self.units += 1
                        applied = True
                else:
                    it[0] -= 1
                    self.units -= 1
                    applied = True
                    if it[0] <= 0:
                        del items[gid]
            it = items.get(gid)
            row["applied"] = applied
            row["quantity_after"] = 0 if it is None else it[0]
        elif action == "remove":
            it = items.pop(gid, None)
            removed = 0 if it is None else it[0]
            self.units -= removed
            row["removed_units"] = removed
        elif action in RESET_ACTIONS:
            row["items_cleared"] = len(items)
            row["units_cleared"] = self.units
            items.clear()
            self.units = 0
        row["units_after"] = self.units
        return row


def _fold_batches(batches, cap: int, actions: tuple | None = None, contents: bool = True):
    """Replay sorted (cart, segment, part, seq) rows; yields Arrow batches of
    FOLD_SCHEMA rows: one 'event' row per distinct seq and one 'item' row per
    item left in a cart when its segment ends; before an emptying action, one
    'emptied' row per item in the cart.  Rows with a quantity come first: they
    are no events but what the cart holds at the start of a part.  ``goes_on``
    tells parts that others of their segment follow.  ``actions`` keeps only the event rows of
    these actions; without ``contents`` there are event rows only."""
    out = {f.name: [] for f in FOLD_SCHEMA.fields}
    keys = list(out)

    def emit(row):
        for k in keys:
            out[k].append(row.get(k))

    def flush_items(cart, state, kind="item", action=None):
        if not contents:
            return
        for gid, (qty, _limit, name, price) in state.items.items():
            emit({"kind": kind, "action": action, "cart_id": cart, "game_id": gid, "name": name, "price": price,
                  "quantity": qty})

    def drain():
        batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
        for k in keys:
            out[k] = []
        return batch

    cur, state, last_seq, goes_on = None, None, None, False
    for batch in batches:
        cols = {n: batch.column(n).to_pylist() for n in
                (*_EVENT, "part", "quantity", "goes_on")}
        for i in range(batch.num_rows):
            cart, seq = cols["cart_id"][i], cols["seq"][i]
            part = cart, cols["segment"][i], cols["part"][i]
            if part != cur:
                if cur is not None and not goes_on:
                    flush_items(cur[0], state)
                cur, state, last_seq, goes_on = part, CartState(cap), None, cols["goes_on"][i]
            if cols["quantity"][i] is not None:
                state.put(*(cols[n][i] for n in ("game_id", "quantity", "stock", "name", "price")))
                continue
            if seq == last_seq:
                continue
            last_seq = seq
            action, gid = cols["action"][i], cols["game_id"][i]
            if action in RESET_ACTIONS:
                flush_items(cart, state, "emptied", action)
            row = state.apply(action, gid, cols["name"][i], cols["price"][i], cols["stock"][i])
            if actions is None or action in actions:
                row.update(kind="event", seq=seq, cart_id=cart, game_id=gid, action=action)
                emit(row)
        if len(out["kind"]) >= 8192:
            yield drain()
    if cur is not None and not goes_on:
        flush_items(cur[0], state)
    if out["kind"]:
        yield drain()


def _part_ends(batches, cap: int):
    """What carts hold at the end of each part; takes rows like ``_fold_batches``."""
    cur, state, last_seq, ended = None, None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            part = tuple(row[n] for n in _PART)
            if part != cur:
                if cur is not None:
                    ended.append(dict(zip(_PART, cur), held=state.held()))
                cur, state, last_seq = part, CartState(cap), None
            if row["quantity"] is not None:
                state.put(*(row[n] for n in ("game_id", "quantity", "stock", "name", "price")))
            elif row["seq"] != last_seq:
                last_seq = row["seq"]
                state.apply(*(row[n] for n in ("action", "game_id", "name", "price", "stock")))
        if ended:
            yield pa.RecordBatch.from_pylist(ended, schema=to_arrow_schema(_ENDS_SCHEMA))
            ended = []
    if cur is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(_PART, cur), held=state.held())], schema=to_arrow_schema(_ENDS_SCHEMA))


def _with_starts(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Events with what the cart holds at the start of their part, sorted to be folded."""
    items = starts.select(*[c for c in starts.columns if c != "start"], F.inline("start"))
    return (events.withColumn("quantity", F.lit(None).cast("int")).unionByName(items, allowMissingColumns=True)
            .repartition(*_PART).sortWithinPartitions(*_PART, "seq"))


def _in_parts(segments: DataFrame, cap: int) -> tuple[DataFrame, DataFrame]:
    """Cut segments into parts of about BUSY_EVENTS events, and find what the cart holds at the
    start of each.  Returns the events with ``part``, and cart_id, segment, part and start."""
    count = segments.count()
    parts = materialize(segments.repartitionByRange(count // BUSY_EVENTS + 1, *_SEGMENT, "seq")
                        .sortWithinPartitions(*_SEGMENT, "seq").withColumn("part", F.spark_partition_id()), "cart-parts")
    nothing = F.array().cast(_HELD)

    def ends(of: DataFrame, starts: DataFrame) -> DataFrame:
        return _with_starts(of, starts).mapInArrow(lambda rows: _part_ends(rows, cap), _ENDS_SCHEMA)

    before = F.lag("held").over(Window.partitionBy(*_SEGMENT).orderBy("part"))
    known = parts.select(*_PART).distinct().withColumn("start", nothing)
    known = materialize(ends(parts, known).withColumn("began", nothing), "part-ends")
    for tries in range(PART_ROUNDS + 1):
        starts = known.withColumn("start", F.coalesce(before, nothing))
        wrong = starts.where(~F.col("start").eqNullSafe(F.col("began"))).select(*_PART, "start")
        if wrong.isEmpty():
            return parts, starts.select(*_PART, "start")
        if tries < PART_ROUNDS:
            again = ends(parts.join(wrong.select(*_PART), _PART, "left_semi"), wrong).join(
                wrong.withColumnRenamed("start", "began"), _PART)
            known = materialize(known.join(wrong, _PART, "left_anti").unionByName(again), "part-ends")
    # All parts before the first wrong one are right, and so is what that one starts with.
    first = wrong.groupBy(*_SEGMENT).agg(F.min("part").alias("first"))
    parts = parts.join(first, _SEGMENT, "left").withColumn("part", F.least("part", "first")).drop("first")
    starts = starts.join(first, _SEGMENT, "left").where("first is null or part <= first")
    return parts, starts.select(*_PART, "start")


def _fold(segments: DataFrame, log: DataFrame, cap: int, actions: tuple | None, contents: bool) -> DataFrame:
    """Fold the segments of a ``log``; those of carts with many events in parts."""
    whole = {"part": F.lit(0), "goes_on": F.lit(False)}
    segments = segments.select(*_EVENT)
    most = log.groupBy("cart_id").count().agg(F.max("count")).first()[0]
    if (most or 0) <= BUSY_EVENTS:
        rows = (segments.withColumns({**whole, "quantity": F.lit(None).cast("int")})
                .repartition(*_SEGMENT).sortWithinPartitions(*_SEGMENT, "seq"))
    else:
        segments = materialize(segments, "cart-segments")
        busy = segments.groupBy(*_SEGMENT).count().where(F.col("count") > BUSY_EVENTS).select(*_SEGMENT)
        parts, starts = _in_parts(segments.join(busy, _SEGMENT, "left_semi"), cap)
        last = starts.groupBy(*_SEGMENT).agg(F.max("part").alias("last"))
        goes_on = (F.col("part") < F.col("last")).alias("goes_on")
        parts = parts.join(last, _SEGMENT).select(*_EVENT, "part", goes_on)
        starts = starts.join(last, _SEGMENT).select(*_PART, "start", goes_on)
        rows = _with_starts(parts.unionByName(segments.join(busy, _SEGMENT, "left_anti").withColumns(whole)), starts)
    return rows.mapInArrow(lambda it: _fold_batches(it, cap, actions, contents), FOLD_SCHEMA)


def replay_carts(events: DataFrame, cap: int = MAX_CART_UNITS, points: list | None = None,
                 actions: tuple | None = None, contents: bool = True) -> DataFrame:
    """Fold every cart's log into FOLD_SCHEMA rows; see ``_fold_batches``."""
    log = normalized_actions(events)
    return _fold(with_segments(log, points), log, cap, actions, contents)


def cart_replay(events: DataFrame) -> DataFrame:
    """Final contents of every cart, from the events after its last emptying action."""
    log = normalized_actions(events).where("cart_id is not null")
    emptied = (log.filter(F.col("action").isin(*RESET_ACTIONS)).groupBy("cart_id")
               .agg(F.max("seq").alias("segment")))
    recent = (log.join(emptied, "cart_id", "left").where("segment is null or seq > segment")
              .withColumn("segment", F.coalesce("segment", F.lit(_NO_SEGMENT))))
    items = _fold(recent, log, MAX_CART_UNITS, (), True)
    return items.select("cart_id", "game_id", "name", "price", "quantity",
                        (F.col("price") * F.col("quantity").cast("double")).alias("line_total"))


def cart_add_outcomes(events: DataFrame) -> DataFrame:
    ev = replay_carts(events, actions=("add",), contents=False)
    return ev.select("seq", "cart_id", "game_id", "outcome", "quantity_after")


def cart_quantity_changes(events: DataFrame) -> DataFrame:
    ev = replay_carts(events, actions=("increment", "decrement"), contents=False)
    return ev.select("seq", "cart_id", "game_id", "action", "applied", "quantity_after")


def cart_removals(events: DataFrame) -> DataFrame:
    ev = replay_carts(events, actions=("remove",), contents=False)
    return ev.select("seq", "cart_id", "game_id", "removed_units")


def cart_clears(events: DataFrame) -> DataFrame:
    ev = replay_carts(events, actions=("clear", "checkout"), contents=False)
    return ev.select("seq", "cart_id", "action", "items_cleared", "units_cleared")


def cart_sessions(events: DataFrame) -> DataFrame:
    """Sessions split at every login and logout, with units at the end of
    each.  session_no counts the cart's logins and logouts up to the event.  The
    replayed events are stored, as numbering reads them twice."""
    points = seq_points(events)
    ev = materialize(replay_carts(events, points=points, contents=False)
                     .select("cart_id", "seq", "action", "units_after"), "cart-events")
    flag = F.when(F.col("action").isin(*SESSION_ACTIONS), F.lit(1)).otherwise(F.lit(0))
    numbered = running_by_key(ev, "cart_id", "seq", flag, "sum", True, "session_no", points=points)
    last = F.max_by("units_after", "seq")
    return (numbered.groupBy("cart_id", F.col("session_no").cast("long").alias("session_no"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("events"), last.alias("units_at_end")))


def cart_conversion(events: DataFrame) -> DataFrame:
    """Per game, the units put into carts and whether they were bought, dropped or left there."""
    kind, action, quantity = F.col("kind"), F.col("action"), F.col("quantity")
    emptied = kind == "emptied"
    added = (F.col("outcome") == "ACCEPTED") | (F.col("applied") & (action == "increment"))
    dropped = (F.when(emptied & (action != "checkout"), quantity)
               .when(F.col("applied") & (action == "decrement"), 1).otherwise(F.col("removed_units")))

    def total(units: Column) -> Column:
        return F.coalesce(F.sum(units), F.lit(0)).cast("long")

    per_game = replay_carts(events).groupBy("game_id").agg(
        F.count_if(added).alias("units_added"),
        total(F.when(emptied & (action == "checkout"), quantity)).alias("units_bought"),
        total(dropped).alias("units_dropped"), total(F.when(kind == "item", quantity)).alias("units_left"))
    return per_game.where("units_added > 0").withColumn("conversion", F.col("units_bought") / F.col("units_added"))
