"""Plain serial models of the shop's rules, written from their statements,
used to check the distributed jobs on small tables."""

from __future__ import annotations

from collections import defaultdict

RESETS = {"clear", "checkout", "login", "logout"}


def norm_action(a):
    return a.strip().lower() if a is not None else None


def replay_carts(events, cap=5):
    """events: iterable of dicts.  Returns (event_rows, final_items) where
    event_rows maps seq to a dict of results and final_items maps
    (cart_id, game_id) to (name, price, quantity)."""
    by_cart = defaultdict(dict)
    for e in events:
        by_cart[e["cart_id"]].setdefault(e["seq"], e)
    rows, finals = {}, {}
    for cart, evs in by_cart.items():
        items, units = {}, 0
        for seq in sorted(evs):
            e = evs[seq]
            a, g = norm_action(e["action"]), e["game_id"]
            r = {"cart_id": cart, "game_id": g, "action": a}
            if a == "add":
                st = e["stock"]
                if e["name"] is None:
                    r["outcome"] = "UNKNOWN_GAME"
                elif st is None or st <= 0:
                    r["outcome"] = "OUT_OF_STOCK"
                elif units >= cap:
                    r["outcome"] = "CART_FULL"
                elif g in items and items[g][0] >= st:
                    r["outcome"] = "STOCK_REACHED"
                else:
                    r["outcome"] = "ACCEPTED"
                    if g in items:
                        items[g][0] += 1
                    else:
                        items[g] = [1, st, e["name"], e["price"]]
                    units += 1
                r["quantity_after"] = items[g][0] if g in items else 0
            elif a in ("increment", "decrement"):
                applied = False
                if g in items:
                    if a == "increment":
                        if units < cap and items[g][0] < items[g][1]:
                            items[g][0] += 1
                            units += 1
                            applied = True
                    else:
                        items[g][0] -= 1
                        units -= 1
                        applied = True
                        if items[g][0] == 0:
                            del items[g]
                r["applied"] = applied
                r["quantity_after"] = items[g][0] if g in items else 0
            elif a == "remove":
                q = items.pop(g, [0])[0]
                units -= q
                r["removed_units"] = q
            elif a in RESETS:
                r["items_cleared"] = len(items)
                r["units_cleared"] = units
                items, units = {}, 0
            r["units_after"] = units
            rows[seq] = r
        for g, (q, _l, n, p) in items.items():
            finals[(cart, g)] = (n, p, q)
    return rows, finals


def cart_sessions(events):
    rows, _ = replay_carts(events)
    sessions = {}
    counts = defaultdict(int)
    for seq in sorted(rows):
        r = rows[seq]
        if r["action"] in ("login", "logout"):
            counts[r["cart_id"]] += 1
        key = (r["cart_id"], counts[r["cart_id"]])
        s = sessions.setdefault(key, {"first": seq, "last": seq, "n": 0, "units": 0})
        s["last"] = seq
        s["n"] += 1
        s["units"] = r["units_after"]
    return sessions


def rent_serial(users, games, rentals, lines, invoices, requests, cap=5, days=2, max_inv=2):
    """Requests handled one at a time in (o1, o2) order, straight from the
    rules.  requests: dicts with o1, o2, user_id, game_id, quantity, today and
    optional pre_code, post_code, strict_stock.  Returns {(o1, o2): (outcome,
    line_price, invoice_amount)}."""
    import datetime as dt

    active = {u["user_id"]: u["is_active"] for u in users}
    stock = {g["game_id"]: g["stock"] for g in games}
    price = {g["game_id"]: g["daily_price"] for g in games}
    owner = {r["rental_id"]: r["user_id"] for r in rentals}
    distinct = {tuple(sorted(l.items())) for l in lines}
    lines = [dict(t) for t in distinct]
    n_inv = defaultdict(int)
    for i in invoices:
        n_inv[i["rental_id"]] += 1
    next_rental = max([r["rental_id"] for r in rentals] + [0]) + 1
    out = {}
    for r in sorted(requests, key=lambda r: (r["o1"], r["o2"])):
        u, g, q, today = r["user_id"], r["game_id"], r["quantity"], r["today"]
        mine = [l for l in lines if l["rental_id"] in owner and u is not None
                and owner[l["rental_id"]] == u]
        held = sum(l["quantity"] or 0 for l in mine if l["returned_date"] is None)
        same_day = sorted({l["rental_id"] for l in mine
                           if l["returned_date"] is None and l["start_date"] == today})
        sd = same_day[0] if same_day else None
        st = stock.get(g)
        strict = r.get("strict_stock", False)
        stock_ok = (st is not None and st >= 1 and (q is None or st >= q)) if strict else (
            st is None or q is None or st >= q)
        code = None
        if r.get("pre_code"):
            code = r["pre_code"]
        elif strict and not stock_ok:
            code = "OUT_OF_STOCK"
        elif r.get("post_code"):
            code = r["post_code"]
        elif q is None or q < 1:
            code = "INVALID_QUANTITY"
        elif active.get(u) is False:
            code = "NOT_MEMBER"
        elif q + held > cap:
            code = "OVER_LIMIT"
        elif not stock_ok:
            code = "INSUFFICIENT_STOCK"
        elif sd is None and active.get(u) is not True:
            code = "INACTIVE_USER"
        elif g not in stock:
            code = "UNKNOWN_GAME"
        elif sd is not None and any(l["rental_id"] == sd and l["game_id"] == g for l in lines):
            code = "DUPLICATE_LINE"
        lp = amount = None
        if code is None:
            if sd is None:
                sd = next_rental
                next_rental += 1
                owner[sd] = u
            lp = None if price[g] is None else price[g] * float(q) * float(days)
            lines.append({"rental_id": sd, "game_id": g, "quantity": q, "duration_days": days,
                          "line_price": lp, "start_date": today,
                          "due_date": today + dt.timedelta(days=days), "returned_date": None})
            if st is not None:
                stock[g] = st - q
            if n_inv[sd] >= max_inv:
                code = "ACCEPTED_NO_INVOICE"
            else:
                n_inv[sd] += 1
                prices = [l["line_price"] for l in lines
                          if l["rental_id"] == sd and l["returned_date"] is None
                          and l["line_price"] is not None]
                amount = sum(prices) if prices else None
                code = "ACCEPTED"
        out[(r["o1"], r["o2"])] = (code, lp, amount)
    return out


def js_number(x):
    """A double as a browser prints it, from Python's shortest round-trip
    digits."""
    import math

    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp = repr(abs(x)).partition("e")
    whole, _, frac = mantissa.partition(".")
    every = whole + frac
    leading = len(every) - len(every.lstrip("0"))
    point = len(whole) - leading + (int(exp) if exp else 0)
    digits = every.lstrip("0").rstrip("0") or "0"
    k, n = len(digits), point
    if k <= n <= 21:
        body = digits + "0" * (n - k)
    elif 0 < n <= 21:
        body = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        body = digits[0] + ("." + digits[1:] if k > 1 else "") + "e" + ("+" if e >= 0 else "-") + str(abs(e))
    return sign + body


def plain(text):
    """Text without case and accents, for comparing emails."""
    import unicodedata

    return None if text is None else "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).casefold()


def command_serial(shop, commands, cap=5, days=2, max_inv=2):
    """Rents and returns handled one at a time by seq over whole tables.  ``shop`` maps table
    names to lists of dicts and is changed in place.  Returns {seq: (outcome, line_price,
    due_date, invoice_amount, fee)}."""
    import datetime as dt

    users = {u["user_id"]: u for u in shop["users"]}
    games = {g["game_id"]: g for g in shop["games"]}
    owner = {r["rental_id"]: r["user_id"] for r in shop["rentals"]}
    lines = shop["rental_lines"] = [dict(t) for t in {tuple(l.items()): 0 for l in shop["rental_lines"]}]
    invoices = shop["invoices"]
    led_to, out = {}, {}
    first = lambda rows, *by: min(rows, key=lambda l: [(l[c] is not None, l[c]) for c in by])

    def bill(rental, day, amount):
        invoices.append({"rental_id": rental, "invoice_date": day, "amount": amount})

    for c in sorted(commands, key=lambda c: c["seq"]):
        kind, today, g = c["command"].strip().lower(), c["request_date"], c["game_id"]
        late = lambda l: max((today - l["due_date"]).days, 0) if l["due_date"] else 0
        if kind == "rent":
            mine = [l for l in lines if c["user_id"] is not None and owner.get(l["rental_id"]) == c["user_id"] and l["returned_date"] is None]
            joins = min((l["rental_id"] for l in mine if l["start_date"] == today), default=None)
            q, game, member = c["quantity"], games.get(g), users.get(c["user_id"], {}).get("is_active")
            if q is None or q < 1:
                code = "INVALID_QUANTITY"
            elif member is False:
                code = "NOT_MEMBER"
            elif q + sum(l["quantity"] or 0 for l in mine) > cap:
                code = "OVER_LIMIT"
            elif game and game["stock"] is not None and game["stock"] < q:
                code = "INSUFFICIENT_STOCK"
            elif joins is None and not member:
                code = "INACTIVE_USER"
            elif not game:
                code = "UNKNOWN_GAME"
            elif any(l["rental_id"] == joins and l["game_id"] == g for l in lines):
                code = "DUPLICATE_LINE"
            else:
                if joins is None:
                    joins = max([*owner, *(l["rental_id"] for l in lines), *(i["rental_id"] or 0 for i in invoices)]) + 1
                    owner[joins] = c["user_id"]
                    shop["rentals"].append({"rental_id": joins, "user_id": c["user_id"]})
                price = None if game["daily_price"] is None else game["daily_price"] * q * days
                due = today + dt.timedelta(days)
                lines.append({"rental_id": joins, "game_id": g, "quantity": q, "duration_days": days, "line_price": price,
                              "start_date": today, "due_date": due, "returned_date": None})
                if game["stock"] is not None:
                    game["stock"] -= q
                led_to[c["seq"]] = joins
                code, amount = "ACCEPTED_NO_INVOICE", None
                if sum(i["rental_id"] == joins for i in invoices) < max_inv:
                    known = [l["line_price"] for l in lines if l["rental_id"] == joins and l["returned_date"] is None and l["line_price"] is not None]
                    code, amount = "ACCEPTED", sum(known) if known else None
                    bill(joins, today, amount)
                out[c["seq"]] = (code, price, due, amount, None)
                continue
            out[c["seq"]] = (code, None, None, None, None)
        elif kind == "return":
            rental = c["rental_id"] if c["rental_id"] is not None else led_to.get(c["rent_seq"])
            own = [l for l in lines if rental is not None and l["rental_id"] == rental]
            fee = None
            if g is not None:
                found = [l for l in own if l["game_id"] == g and l["returned_date"] is None]
                code = "ACCEPTED" if found else "NO_OPEN_LINE"
                if found:
                    line = first(found, "quantity", "due_date")
                    fee = 5.0 * late(line)
                    if g in games and line["quantity"] is not None:
                        games[g]["stock"] = (games[g]["stock"] or 0) + line["quantity"]
            else:
                found = [l for l in own if l["game_id"] in games]
                email = plain(users.get(owner.get(rental), {}).get("email"))
                if c["rental_id"] is None and c["rent_seq"] is None:
                    code = "MISSING_ID"
                elif not found or email is None or plain(c["email"]) != email:
                    code = "NOT_FOUND_OR_NOT_OWNER"
                else:
                    line = first(found, "game_id", "quantity", "returned_date", "line_price", "due_date")
                    code = "ALREADY_RETURNED" if line["returned_date"] else "ACCEPTED"
                    if code == "ACCEPTED":
                        if line["line_price"] is not None and line["quantity"] is not None:
                            fee = line["line_price"] * 0.1 * late(line) * line["quantity"]
                        if games[line["game_id"]]["stock"] is not None:
                            games[line["game_id"]]["stock"] += line["quantity"] or 0
                    found = own
            if code == "ACCEPTED":
                for l in found:
                    l["returned_date"] = today
                if fee and fee > 0:
                    bill(rental, today, fee)
            out[c["seq"]] = (code, None, None, None, fee)
    return out
