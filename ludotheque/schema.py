"""Declared schemas of the shop tables and request logs, and shop constants."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("daily_price", T.DoubleType()),
    T.StructField("stock", T.IntegerType()),
])

RENTALS = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

RENTAL_LINES = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("duration_days", T.IntegerType()),
    T.StructField("line_price", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("returned_date", T.DateType()),
])

INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("payment_date", T.DateType()),
])

REGISTRATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("confirm_password", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("password_hash", T.StringType()),
])

RENT_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("request_date", T.DateType()),
])

RETURN_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("request_date", T.DateType()),
])

RENTAL_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("command", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("rent_seq", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("request_date", T.DateType()),
])

PAYMENT_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("request_date", T.DateType()),
])

CHECKOUTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("cart_json", T.StringType()),
    T.StructField("paid", T.BooleanType()),
    T.StructField("request_date", T.DateType()),
])

CART_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "games": GAMES,
    "rentals": RENTALS,
    "rental_lines": RENTAL_LINES,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "registrations": REGISTRATIONS,
    "rent_requests": RENT_REQUESTS,
    "return_requests": RETURN_REQUESTS,
    "rental_commands": RENTAL_COMMANDS,
    "payment_requests": PAYMENT_REQUESTS,
    "checkouts": CHECKOUTS,
    "cart_events": CART_EVENTS,
}

# The six tables of the shop database, in load order (parents first).
SHOP_TABLES = ("users", "games", "rentals", "rental_lines", "invoices", "payments")

# Game categories and banks the shop's schema accepts (its two ENUM columns).
CATEGORIES = ("Classique", "Console", "Ordinateur", "Equipement")
BANKS = ("RBC", "Desjardins", "National Bank", "Tangerine", "BMO")

# Shop rules, with the values the shop uses.
MAX_UNITS_HELD = 5           # units a member may hold at once
DEFAULT_RENTAL_DAYS = 2      # length of a rental made from a request
FLAT_FEE_PER_DAY = 5.0       # late fee per day when a single line is returned
PERCENT_FEE_PER_DAY = 0.1    # late fee per day, as a share of the line price, on web returns
MAX_INVOICES_PER_RENTAL = 2  # invoices a rental may carry
MAX_CART_UNITS = 5           # units a cart may hold

# Labels shown to members (the shop's pages are in French).
STATUS_RETURNED = "terminée"
STATUS_OVERDUE = "en retard"
STATUS_ACTIVE = "active"
CATALOG_LABEL = "Tous les jeux"
CHARGE_PREFIX = "Jeu vidéo: "
CHARGE_CURRENCY = "eur"

# Snapshot date of the shop tables.
DEFAULT_AS_OF = "2024-07-01"
