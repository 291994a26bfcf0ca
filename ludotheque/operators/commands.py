"""Rents and returns of one log, applied one at a time in seq order.

A command depends on earlier ones through a member's rentals and through the stock of a game.
Each member's commands are folded in order, given a verdict for every rent: whether the game
had enough stock.  Each game's stock is then followed in order, given what members took and
brought back, which gives new verdicts.  Both steps repeat until no verdict changes, after the
first round only for members with a changed verdict and games of which they now take or bring
back something else.  The first command that is still judged wrongly is right after the next round, so rounds end, and
with the result of handling the whole log in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludotheque.functions import text as X
from ludotheque.operators.ids import assign_ids
from ludotheque.schema import (DEFAULT_RENTAL_DAYS, FLAT_FEE_PER_DAY, MAX_INVOICES_PER_RENTAL, MAX_UNITS_HELD,
                               PERCENT_FEE_PER_DAY)
from ludotheque.session import materialize, scratch_path, spread

_ROWS = ("account string, seq long, kind string, rental_id long, game_id long, quantity int, line_price double, "
         "due_date date, start_date date, returned_date date, today date, is_active boolean, known boolean, "
         "daily_price double, rent_seq long, owner boolean, invoices long, stock_ok boolean")
_DECIDED = [("account", pa.string()), ("seq", pa.int64()), ("kind", pa.string()), ("quantity", pa.int64()), ("outcome", pa.string()), ("game_id", pa.int64()), ("takes", pa.int64()), ("units", pa.int64()),
            ("from_zero", pa.bool_()), ("line_price", pa.float64()), ("invoice_amount", pa.float64()), ("invoiced", pa.bool_()),
            ("fee", pa.float64()), ("rental_id", pa.int64()), ("opened_by", pa.int64()), ("stock_ok", pa.bool_())]
_TYPES = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean", pa.float64(): "double"}
ACCEPTED = ("ACCEPTED", "ACCEPTED_NO_INVOICE")


@dataclass
class CommandRun:
    outcomes: DataFrame      # seq, outcome, line_price, due_date, invoice_amount, fee, rental_id
    new_rentals: DataFrame   # rentals rows to append
    new_lines: DataFrame     # rental_lines rows to append, still open
    closures: DataFrame      # seq, rental_id, game_id (null: the whole rental), returned_date
    stock: DataFrame         # game_id, stock of every game with a command
    new_invoices: DataFrame  # invoices rows to append: rents and late fees


def _nulls_first(*values: object) -> tuple:
    return tuple((v is not None, v) for v in values)


class Account:
    """One member's rentals while their commands are applied.  A rental opened here has the
    negative seq of the rent that opened it as its key."""

    def __init__(self) -> None:
        self.lines: dict[int, list[dict]] = {}
        self.invoices: Counter[int] = Counter()
        self.of_rent: dict[int, int] = {}

    def store(self, line: dict) -> None:
        self.lines.setdefault(line["rental_id"], []).append(line)
        self.invoices[line["rental_id"]] = line["invoices"]

    def rent(self, r: dict) -> dict:
        still_open = [(key, line) for key, lines in self.lines.items() for line in lines if line["returned_date"] is None]
        held = sum(line["quantity"] or 0 for _, line in still_open)
        # New rentals come after those of the snapshot, in the order they were opened.
        today = min((key for key, line in still_open if line["start_date"] == r["today"]), key=lambda k: (k < 0, abs(k)), default=None)
        quantity = r["quantity"]
        code = None
        if quantity is None or quantity < 1:
            code = "INVALID_QUANTITY"
        elif r["is_active"] is False:
            code = "NOT_MEMBER"
        elif held + quantity > MAX_UNITS_HELD:
            code = "OVER_LIMIT"
        later = None
        if today is None and r["is_active"] is not True:
            later = "INACTIVE_USER"
        elif not r["known"]:
            later = "UNKNOWN_GAME"
        elif today is not None and any(line["game_id"] == r["game_id"] for line in self.lines[today]):
            later = "DUPLICATE_LINE"
        takes = None if code or later else quantity
        code = code or ("INSUFFICIENT_STOCK" if not r["stock_ok"] else later)
        if code:
            return {"outcome": code, "takes": takes}
        key = -r["seq"] if today is None else today
        price = None if r["daily_price"] is None else r["daily_price"] * quantity * DEFAULT_RENTAL_DAYS
        self.lines.setdefault(key, []).append({
            "game_id": r["game_id"], "quantity": quantity, "line_price": price, "start_date": r["today"], "known": True,
            "due_date": r["today"] + timedelta(DEFAULT_RENTAL_DAYS), "returned_date": None})
        self.of_rent[r["seq"]] = key
        done = {"outcome": "ACCEPTED_NO_INVOICE", "takes": takes, "line_price": price, "key": key}
        if self.invoices[key] < MAX_INVOICES_PER_RENTAL:
            self.invoices[key] += 1
            prices = [line["line_price"] for line in self.lines[key] if line["returned_date"] is None and line["line_price"] is not None]
            done |= {"outcome": "ACCEPTED", "invoiced": True, "invoice_amount": sum(prices) if prices else None}
        return done

    def bring_back(self, r: dict) -> dict:
        if r["rental_id"] is None and r["rent_seq"] is None and r["game_id"] is None:
            return {"outcome": "MISSING_ID"}
        key = self.of_rent.get(r["rent_seq"]) if r["rental_id"] is None else r["rental_id"]
        lines = self.lines.get(key, [])
        return self._one_line(r, key, lines) if r["game_id"] is not None else self._whole_rental(r, key, lines)

    def _one_line(self, r: dict, key: int | None, lines: list[dict]) -> dict:
        found = [line for line in lines if line["game_id"] == r["game_id"] and line["returned_date"] is None]
        if not found:
            return {"outcome": "NO_OPEN_LINE"}
        first = min(found, key=lambda line: _nulls_first(line["quantity"], line["due_date"]))
        fee = FLAT_FEE_PER_DAY * _days_late(first["due_date"], r["today"])
        return self._close(r, key, found, fee, r["game_id"], first["quantity"]) | {"from_zero": True}

    def _whole_rental(self, r: dict, key: int | None, lines: list[dict]) -> dict:
        found = [line for line in lines if line["known"]]
        if not found or not r["owner"]:
            return {"outcome": "NOT_FOUND_OR_NOT_OWNER"}
        order = ("game_id", "quantity", "returned_date", "line_price", "due_date")
        first = min(found, key=lambda line: _nulls_first(*(line[c] for c in order)))
        if first["returned_date"] is not None:
            return {"outcome": "ALREADY_RETURNED"}
        price, quantity = first["line_price"], first["quantity"]
        late = _days_late(first["due_date"], r["today"])
        fee = None if price is None or quantity is None else price * PERCENT_FEE_PER_DAY * late * quantity
        return self._close(r, key, lines, fee, first["game_id"], quantity)

    def _close(self, r: dict, key: int, lines: list[dict], fee: float | None, game: int, units: int | None) -> dict:
        for line in lines:
            line["returned_date"] = r["today"]
        self.invoices[key] += bool(fee and fee > 0)
        return {"outcome": "ACCEPTED", "fee": fee, "game_id": game, "units": units, "key": key}


def _days_late(due: date | None, today: date) -> int:
    return max((today - due).days, 0) if due else 0


def _fold_accounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by account: first the stored lines, then commands in order."""
    done = []
    for _, own in groupby((row for batch in batches for row in batch.to_pylist()), key=itemgetter("account")):
        account = Account()
        for row in own:
            if row["kind"] == "line":
                account.store(row)
                continue
            found = account.rent(row) if row["kind"] == "rent" else account.bring_back(row)
            key = found.pop("key", None)
            where = {} if key is None else {"rental_id": key} if key >= 0 else {"opened_by": -key}
            done.append({"account": row["account"], "seq": row["seq"], "kind": row["kind"], "quantity": row["quantity"] if row["kind"] == "rent" else None,
                         "game_id": row["game_id"], "stock_ok": row["stock_ok"]} | found | where)
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, pa.schema(_DECIDED))
                done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, pa.schema(_DECIDED))


_VERDICTS = "account string, seq long, game_id long, stock_ok boolean, changed boolean, stock long"
_STOCK = pa.schema([("account", pa.string()), ("seq", pa.int64()), ("game_id", pa.int64()), ("stock_ok", pa.bool_()), ("changed", pa.bool_()), ("stock", pa.int64())])


def _fold_games(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by game, in order: whether each rent finds enough stock, and the stock after it."""
    game, stock = (), None
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if r["game_id"] != game:
                game, stock = r["game_id"], r["stock0"]
            enough = stock is None or r["quantity"] is None or stock >= r["quantity"]
            if r["takes"] is not None and enough and stock is not None:
                stock -= r["takes"]
            if r["units"] is not None and (stock is not None or r["from_zero"]):
                stock = (stock or 0) + r["units"]
            done.append({"account": r["account"], "seq": r["seq"], "game_id": game, "stock_ok": enough, "stock": stock,
                         "changed": r["kind"] == "rent" and enough != r["stock_ok"]})
        yield pa.RecordBatch.from_pylist(done, _STOCK)


def _account_rows(users: DataFrame, games: DataFrame, rentals: DataFrame, lines: DataFrame, invoices: DataFrame,
                  commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Commands and stored lines, each with the account it belongs to: that of the rental's member, or
    of the rental itself where it has none.  A rental that is back already and that no return names
    has no effect on any command, so its lines are left out."""
    kind = F.lower(X.utrim(F.col("command")))
    given = commands.withColumn("kind", kind).where(F.col("kind").isin("rent", "return"))
    rents = given.where("kind = 'rent'").select(F.col("seq").alias("rent_seq"), F.col("user_id").alias("renter"))
    owners = rentals.select("rental_id", F.col("user_id").alias("holder"))
    members = users.select(F.col("user_id").alias("member"), "is_active", F.col("email").alias("own_email"))
    shelf = games.select("game_id", F.lit(True).alias("known"), "daily_price")
    is_rent = F.col("kind") == "rent"
    given = given.join(rents, "rent_seq", "left").join(owners, "rental_id", "left")
    member = F.when(is_rent, F.col("user_id")).when(F.col("rental_id").isNotNull(), F.col("holder")).otherwise(F.col("renter"))
    account = F.coalesce(F.concat(F.lit("member "), "member_id"), F.when(~is_rent, F.concat(F.lit("rental "), "rental_id")),
                         F.concat(F.lit("command "), "seq"))
    own = F.coalesce(X.ci_ai(F.col("email")) == X.ci_ai(F.col("own_email")), F.lit(False))
    given = (given.withColumn("member_id", member).join(members, F.col("member_id") == F.col("member"), "left").join(shelf, "game_id", "left")
             .select(account.alias("account"), "seq", "kind", "rental_id", "game_id", "quantity", F.col("request_date").alias("today"),
                     "is_active", F.coalesce("known", F.lit(False)).alias("known"), "daily_price", "rent_seq", own.alias("owner"), "user_id"))
    given = materialize(given, "commands")
    held = F.coalesce(F.concat(F.lit("member "), "holder"), F.concat(F.lit("rental "), "rental_id"))
    named = lines.where("returned_date is null").select("rental_id").unionAll(given.where("kind = 'return'").select("rental_id"))
    in_play = (named.select("rental_id", F.lit(True).alias("in_play")).unionAll(invoices.select("rental_id", F.lit(False)))
               .where("rental_id is not null").groupBy("rental_id").agg(F.count_if(~F.col("in_play")).alias("invoices"), F.max("in_play").alias("in_play"))
               .where("in_play").join(owners, "rental_id", "left").withColumn("account", held)
               .join(given.select("account").distinct(), "account", "left_semi").select("rental_id", "account", "invoices"))
    stored = (lines.where("rental_id is not null").distinct().join(materialize(in_play, "rentals-in-play"), "rental_id")
              .join(shelf.drop("daily_price"), "game_id", "left")
              .select("account", F.lit("line").alias("kind"), "rental_id", "game_id", "quantity", "line_price", "due_date", "start_date",
                      "returned_date", F.coalesce("known", F.lit(False)).alias("known"), "invoices"))
    return given, materialize(stored, "account-lines")


def apply_commands(users: DataFrame, games: DataFrame, rentals: DataFrame, lines: DataFrame, invoices: DataFrame,
                   commands: DataFrame) -> CommandRun:
    """Apply a log of rents and returns to the shop, one command at a time by seq.

    A rent follows the rules of ``renting.rent_batch``, a return with a game_id those of
    ``workflows.return_lines``, any other those of ``workflows.return_rentals``.  Returns free
    stock and units for later rents, and late fees count as invoices of their rental.  A return
    names a rental by rental_id or else, by rent_seq, the one that an earlier accepted rent led
    to.  Case and white space around the command don't matter; unknown commands are left out.
    """
    given, stored = _account_rows(users, games, rentals, lines, invoices, commands)
    spark = commands.sparkSession
    full = spark.createDataFrame([], _ROWS)
    decided_as = ", ".join(f"{name} {_TYPES[kind]}" for name, kind in _DECIDED)
    stock0 = games.select("game_id", F.col("stock").alias("stock0"))
    path = scratch_path(spark, "command-rounds")

    def rounds(part: str, columns: str) -> DataFrame:
        return spark.read.schema(f"{columns}, round int").parquet(f"{path}/{part}")

    held, judged, n = stored, given.withColumn("stock_ok", F.lit(True)), 1
    while True:
        rows = full.unionByName(held, True).unionByName(judged.drop("user_id"), True)
        (rows.repartition("account").sortWithinPartitions("account", "seq").mapInArrow(_fold_accounts, decided_as)
         .write.parquet(f"{path}/decided/round={n}"))
        every = rounds("decided", decided_as)
        decided = _latest(every)
        if n == 1:
            moves = decided.join(spread(stock0), "game_id", "left")
        else:
            moved = materialize(_moved_games(every, n).join(spread(stock0), F.col("moved") == F.col("game_id"), "left").drop("game_id"), "moved-games")
            moves = decided.join(moved, decided["game_id"].eqNullSafe(moved["moved"]))
        moves = moves.select("account", "seq", "kind", "game_id", "quantity", "takes", "units", "from_zero", "stock_ok", "stock0")
        # Later rounds read only the verdicts that changed, so these have files of their own.
        (moves.repartition("game_id").sortWithinPartitions("game_id", "seq").mapInArrow(_fold_games, _VERDICTS)
         .write.partitionBy("changed").parquet(f"{path}/verdicts/round={n}"))
        verdicts = rounds("verdicts", _VERDICTS)
        changed = verdicts.where("changed")
        accounts = materialize(changed.where(F.col("round") == n).select("account").distinct(), "changed-accounts")
        if accounts.isEmpty():
            return _run(given, materialize(decided, "decided"), materialize(_latest(verdicts), "stock"), rentals, lines, invoices)
        # Every rent starts with enough stock; after that, its last change counts.
        last = changed.groupBy("seq").agg(F.max(F.struct("round", "stock_ok")).alias("last")).select("seq", "last.stock_ok")
        held = stored.join(accounts, "account", "left_semi")
        judged = (given.join(accounts, "account", "left_semi").join(spread(last), "seq", "left")
                  .withColumn("stock_ok", F.coalesce("stock_ok", F.lit(True))))
        n += 1


def _latest(rows: DataFrame) -> DataFrame:
    """Each command's row of the last round that has one.  The first round has all commands."""
    last = rows.where("round > 1").groupBy("seq").agg(F.max("round").alias("last"))
    return rows.join(last, "seq", "left").where(F.col("round") == F.coalesce("last", F.lit(1))).drop("last", "round")


def _moved_games(decided: DataFrame, n: int) -> DataFrame:
    """Games of which a command takes or brings back something else since round ``n``."""
    move = F.struct("game_id", "takes", "units", "from_zero")
    now = decided.where(F.col("round") == n).select("seq", move.alias("now"))
    before = _latest(decided.where(F.col("round") < n)).select("seq", move.alias("before"))
    return (now.join(spread(before), "seq").where(~F.col("now").eqNullSafe(F.col("before")))
            .select(F.explode(F.array("now.game_id", "before.game_id")).alias("moved")).distinct())


def _run(given: DataFrame, decided: DataFrame, verdicts: DataFrame, rentals: DataFrame, lines: DataFrame, invoices: DataFrame) -> CommandRun:
    done = decided.drop("account", "kind", "quantity", "stock_ok", "takes", "units", "from_zero").join(given.select("seq", "kind", "user_id", "quantity", "today", F.col("game_id").alias("asked")), "seq")
    opened = done.where("opened_by = seq").select("seq", "user_id")
    # Lines and invoices may name rentals that the shop has no header of.
    top = (rentals.select("rental_id").unionAll(lines.select("rental_id")).unionByName(invoices.select("rental_id", "invoice_id"), True)
           .agg(F.max("rental_id").alias("rental"), F.max("invoice_id").alias("invoice")).first())
    new = materialize(assign_ids(opened, "seq", "new_id", (top["rental"] or 0) + 1), "new-rentals")
    done = (done.join(new.select(F.col("seq").alias("opened_by"), "new_id"), "opened_by", "left")
            .withColumn("rental_id", F.coalesce("rental_id", "new_id")))
    done = materialize(done.withColumn("due_date", F.date_add("today", DEFAULT_RENTAL_DAYS)), "outcomes")
    taken = done.where((F.col("kind") == "rent") & F.col("outcome").isin(*ACCEPTED))
    back = done.where("kind = 'return' and outcome = 'ACCEPTED'")
    new_lines = taken.select("rental_id", "game_id", "quantity", F.lit(DEFAULT_RENTAL_DAYS).cast("int").alias("duration_days"), "line_price",
                             F.col("today").alias("start_date"), "due_date", F.lit(None).cast("date").alias("returned_date"))
    bills = taken.where("invoiced").select("seq", "rental_id", "today", F.col("invoice_amount").alias("amount")).unionAll(
        back.where("fee > 0").select("seq", "rental_id", "today", F.col("fee").alias("amount")))
    numbered = assign_ids(bills, "seq", "invoice_id", (top["invoice"] or 0) + 1).select("invoice_id", "rental_id", F.col("today").alias("invoice_date"), "amount")
    outcomes = done.select("seq", "outcome", "line_price", F.when(F.col("outcome").isin(*ACCEPTED) & (F.col("kind") == "rent"), F.col("due_date"))
                           .alias("due_date"), "invoice_amount", "fee", "rental_id")
    last = verdicts.where("game_id is not null").groupBy("game_id").agg(F.max(F.struct("seq", "stock")).alias("last"))
    return CommandRun(outcomes, new.select(F.col("new_id").alias("rental_id"), "user_id"), new_lines,
                      back.select("seq", "rental_id", F.col("asked").alias("game_id"), F.col("today").alias("returned_date")),
                      last.select("game_id", F.col("last.stock").cast("int").alias("stock")), numbered)


def close_lines(lines: DataFrame, closures: DataFrame) -> DataFrame:
    """Lines with the dates on which they came back.  The return of a single line closes it if it is
    open; that of a whole rental overwrites the dates of all its lines."""
    whole = closures.where("game_id is null").groupBy("rental_id").agg(F.max(F.struct("seq", "returned_date")).alias("_whole"))
    single = closures.where("game_id is not null").groupBy("rental_id", "game_id").agg(F.min(F.struct("seq", "returned_date")).alias("_single"))
    return (lines.join(whole, "rental_id", "left").join(single, ["rental_id", "game_id"], "left")
            .withColumn("returned_date", F.coalesce("_whole.returned_date", "returned_date", "_single.returned_date"))
            .select(*lines.columns))


def with_stock(games: DataFrame, stock: DataFrame) -> DataFrame:
    """The catalogue with the new stock of some games."""
    return (games.join(stock.select("game_id", F.col("stock").alias("_stock"), F.lit(True).alias("_new")), "game_id", "left")
            .withColumn("stock", F.when(F.col("_new"), F.col("_stock")).otherwise(F.col("stock"))).select(*games.columns))
