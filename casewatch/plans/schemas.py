"""Schemas of the stored outputs (without their ``ds`` partition column)."""

from __future__ import annotations

from pyspark.sql import types as T

from casewatch.sources.tables import SOURCE_SCHEMAS

S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()


def schema(fields: list[tuple[str, T.DataType, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True, {"comment": c}) for n, t, c in fields])


SELLER_APP_PRIOR = schema([
    ("event_date", S, "day before the run"),
    ("seller_id", L, "seller in a case"),
    ("seller_nick", S, "seller nick"),
    ("appkey", S, "app that called the seller's orders"),
    ("app_prior_prob", D, "prior probability of the app for the seller"),
])

SELLER_APP_POSTERIOR = schema([
    ("event_date", S, "order creation day"),
    ("seller_id", L, "seller in a case"),
    ("seller_nick", S, "seller nick"),
    ("appkey", S, "app that called the seller's case orders"),
    ("s_bayes_app_prob", D, "posterior numerator: likelihood times prior"),
    ("s_bayes_prob", D, "evidence: the seller-day's summed numerators"),
    ("app_poster_prob", D, "posterior probability of the app"),
])

APP_ALERTS = schema([
    ("event_date", S, "order creation day"),
    ("appkey", S, "app"),
    ("title", S, "app title"),
    ("appkey_total_order_day", L, "the app's case orders that day"),
    ("total_order_day", L, "all case orders that day"),
    ("caseo_ratio", S, "case share"),
    ("total_seller_day", L, "sellers involved"),
    ("earliest_call_time", S, "earliest call time"),
    ("avg_call_time", S, "average call time"),
    ("median_call_time", S, "median call time"),
])

IP_TRAFFIC_REPORT = schema([
    ("event_date", L, "action day"),
    ("src_ip", S, "address that pulled orders"),
    ("city", S, "city of the address"),
    ("order_id_cnt_uv", L, "orders pulled"),
    ("owner_id_cnt", L, "sellers covered"),
    ("new_owner_cnt", L, "sellers newly covered against the day before"),
    ("new_owner_ratio", S, "share of new sellers among those covered"),
    ("diff_owner_cnt", L, "orders pulled under an ID other than the seller's"),
    ("max_order_url", S, "URL with the most order traffic"),
    ("diff_order_cnt_uv", L, "change in orders against the recent peak"),
    ("diff_ratio", S, "relative change against the recent peak"),
])

SELLER_APP_ORDER_STATE = schema([
    ("seller_id", L, "seller"),
    ("appkey", S, "app"),
    ("order_id", L, "order the app called, NULL marking a pair with no known order"),
])

SELLER_NICK_STATE = schema([
    ("seller_id", L, "seller"),
    ("seller_nick", S, "a nickname seen for the seller"),
])

IP_OWNER_PAIRS = schema([
    ("src_ip", S, "receiving address"),
    ("owner_id", L, "seller"),
    ("events", L, "distinct events of the pair"),
    ("orders", L, "distinct orders of the pair"),
])

ORDER_EVENTS_CLEAN = schema([
    ("event_id", L, "event ID"),
    ("event_time", T.TimestampNTZType(), "event time"),
    ("dst_addr", S, "receiving address"),
    ("owner_id", L, "seller whose data was sent"),
    ("order_id", L, "order concerned"),
    ("type", S, "kind of data"),
    ("dest_type", S, "kind of address"),
    ("src_channel", S, "channel"),
    ("ext_type", S, "sub-channel"),
])

IP_NEW_OWNERS = schema([
    ("src_ip", S, "receiving address"),
    ("new_owner_cnt", L, "sellers reached that were not reached the day before"),
])

IP_EARLY_ALERTS = schema([
    ("src_ip", S, "receiving address"),
    ("rule", S, "limit that was reached"),
    ("total", L, "distinct orders or sellers over the whole day"),
    ("reached_at", T.TimestampNTZType(), "when the count reached the limit"),
])

FAULT_WEIGHTS = schema([
    ("share_weight", D, "weight of the logarithm of an app's order share"),
    ("record_weight", D, "weight of the logarithm of an app's record"),
])

FAULT_RECORDS = schema([
    ("appkey", S, "app"),
    ("faults", D, "closed cases in which the app was at fault"),
    ("expected", D, "summed order shares of the app in closed cases"),
])

FAULT_QUALITY = schema([
    ("cases", L, "later closed cases with two or more apps, one of them at fault"),
    ("model_surprise", D, "mean negative logarithm of the probability given to the app at fault"),
    ("share_surprise", D, "the same with the order share as the probability"),
])

APP_CASE_REPORT = T.StructType([f for f in SOURCE_SCHEMAS["app_case_report"] if f.name != "ds"])

DEVICE_CITIES = schema([
    ("cuid", S, "device"),
    ("city", S, "city it was located in"),
])
IP_DAILY = T.StructType([f for f in SOURCE_SCHEMAS["ip_daily"] if f.name != "ds"])
IP_SERIES = SOURCE_SCHEMAS["ip_series"]

DAILY_NAMES = schema([
    ("kind", S, "app or seller"),
    ("id", S, "app key or seller ID"),
    ("name", S, "its name that day"),
])

NAME_HISTORY = schema([
    ("kind", S, "app or seller"),
    ("id", S, "app key or seller ID"),
    ("name", S, "its name in the period"),
    ("valid_from", S, "first day of the name"),
    ("valid_to", S, "last day of the name, NULL if it still holds"),
])

VOLUME_MARGINS = schema([
    ("known", T.IntegerType(), "about log2 of the days known of an address"),
    ("margin", D, "what to add to the mean logarithm of its volume"),
    ("days", L, "days that it was learned from"),
])

VOLUME_QUALITY = schema([
    ("days", L, "later days of addresses seen in the week before"),
    ("surge_rate", D, "part of them above the limit"),
    ("model_loss", D, "mean quantile loss of the limits"),
    ("peak_loss", D, "the same for one and a half times the peak of the week before"),
])
