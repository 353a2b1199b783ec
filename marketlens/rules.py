"""The declared data rules, as data.

Ninety-one rules guard the raw feeds, the staged tables and the models:
57 not-null, 14 unique, 18 accepted-values, one relationship (every seller
in the seller mart is a member in the user dimension) and one check that
no staged purchase amount is negative. Table names are the stored model
names; raw feeds go by their feed name.
"""

from __future__ import annotations

from dataclasses import dataclass

# Accepted values of the enum columns.
ITEM_STATUS = ("active", "sold", "removed")
ITEM_CONDITION = ("new", "fair", "good", "like_new")
EVENT_TYPE = ("activation", "purchase", "listing_created", "profile_completed")
NOTIFICATION_TYPE = ("new_message", "price_drop", "promo", "reactivation", "item_sold")
CHANNEL = ("email", "push", "sms")
PAYMENT_METHOD = ("credit_card", "paypal", "google_pay", "apple_pay")
ACCOUNT_TYPE = ("basic", "premium")
SIGNUP_CHANNEL = ("direct", "email", "organic_search", "paid_ads", "social_media", "referral")
DEVICE_TYPE = ("mobile", "desktop", "tablet")
USER_STATUS = ("active", "inactive", "suspended")
USER_SEGMENT = ("Buyer & Seller", "Buyer Only", "Seller Only", "Inactive")
ACTIVITY_STATUS = ("Active", "At Risk", "Churned")
SELLER_TIER = ("Power Seller", "Active Seller", "Casual Seller", "New Seller")


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    kind: str                      # not_null, unique, accepted_values, relationships, non_negative
    values: tuple = ()             # accepted values
    parent: tuple = ()             # (parent table, parent column) for relationships


def _nn(table, *cols):
    return [Rule(table, c, "not_null") for c in cols]


def _uq(table, col):
    return [Rule(table, col, "unique")]


def _av(table, col, values):
    return [Rule(table, col, "accepted_values", tuple(values))]


RULES: list[Rule] = [
    # raw feeds
    *_nn("items", "seller_id", "title", "category", "price"), *_av("items", "status", ITEM_STATUS),
    *_nn("lifecycle_events", "user_id"), *_av("lifecycle_events", "event_type", EVENT_TYPE),
    *_nn("notifications", "user_id"), *_av("notifications", "type", NOTIFICATION_TYPE),
    *_av("notifications", "channel", CHANNEL),
    *_nn("purchases", "buyer_id", "seller_id", "item_id", "purchase_amount"),
    *_av("purchases", "payment_method", PAYMENT_METHOD),
    *_nn("search_events", "user_id", "query"),
    *_uq("users", "user_id"), *_nn("users", "user_id"),
    *_av("users", "account_type", ACCOUNT_TYPE), *_av("users", "signup_channel", SIGNUP_CHANNEL),
    *_av("users", "device_type", DEVICE_TYPE), *_av("users", "status", USER_STATUS),
    # staged tables
    *_uq("stg_clicks", "click_key"), *_nn("stg_clicks", "click_key"),
    *_uq("stg_impressions", "impression_key"), *_nn("stg_impressions", "impression_key"),
    *_uq("stg_items", "item_key"), *_nn("stg_items", "item_key"),
    *_av("stg_items", "condition", ITEM_CONDITION), *_av("stg_items", "status", ITEM_STATUS),
    *_uq("stg_lifecycle_events", "event_key"), *_nn("stg_lifecycle_events", "event_key", "user_id"),
    *_uq("stg_notifications", "notification_key"),
    *_nn("stg_notifications", "notification_key", "user_id"),
    *_av("stg_notifications", "notification_type", NOTIFICATION_TYPE),
    *_av("stg_notifications", "channel", CHANNEL),
    *_uq("stg_purchases", "purchase_key"),
    *_nn("stg_purchases", "purchase_key", "buyer_id", "seller_id", "item_id", "purchase_amount"),
    *_uq("stg_search_events", "search_key"),
    *_nn("stg_search_events", "search_key", "user_id", "search_query"),
    *_uq("stg_users", "user_id"),
    *_nn("stg_users", "user_id", "signup_at", "country", "city", "age_group", "is_seller"),
    *_av("stg_users", "account_type", ACCOUNT_TYPE),
    # dimensions
    *_uq("dim_users", "user_id"),
    *_nn("dim_users", "user_id", "signup_date", "total_purchases", "buyer_lifetime_value",
         "total_listings"),
    *_av("dim_users", "user_segment", USER_SEGMENT), *_av("dim_users", "activity_status", ACTIVITY_STATUS),
    *_uq("dim_items", "item_key"), *_nn("dim_items", "item_key", "seller_id", "price"),
    *_av("dim_items", "status", ITEM_STATUS),
    # facts
    *_uq("fct_purchases", "purchase_key"),
    *_nn("fct_purchases", "purchase_key", "user_id", "seller_id", "purchase_date"),
    *_nn("fct_item_engagement", "item_key", "seller_id"),
    # marts
    *_uq("mart_daily_metrics", "metric_date"),
    *_nn("mart_daily_metrics", "metric_date", "purchases", "gross_merchandise_value",
         "platform_revenue"),
    *_uq("mart_seller_performance", "seller_id"), *_nn("mart_seller_performance", "seller_id"),
    *_av("mart_seller_performance", "seller_tier", SELLER_TIER),
    Rule("mart_seller_performance", "seller_id", "relationships", parent=("dim_users", "user_id")),
    *_nn("mart_category_performance", "category"),
    *_nn("mart_cohort_retention", "cohort_month", "cohort_size", "activity_month"),
    Rule("stg_purchases", "purchase_amount", "non_negative"),
]

# Not-null rules of the raw feeds, by stored table name, in rule order.
RAW_NOT_NULL = [("listings", "seller_id"), ("listings", "title"), ("listings", "category"),
                ("listings", "price"), ("lifecycle_events", "user_id"), ("notifications", "user_id"),
                ("purchases", "buyer_id"), ("purchases", "seller_id"), ("purchases", "item_id"),
                ("purchases", "purchase_amount"), ("search_events", "user_id"),
                ("search_events", "query"), ("members", "user_id")]

# Accepted-values rules of the raw feeds, by stored table name.
RAW_ACCEPTED = [("listings", "status", ITEM_STATUS), ("lifecycle_events", "event_type", EVENT_TYPE),
                ("notifications", "type", NOTIFICATION_TYPE), ("notifications", "channel", CHANNEL),
                ("purchases", "payment_method", PAYMENT_METHOD), ("members", "account_type", ACCOUNT_TYPE),
                ("members", "signup_channel", SIGNUP_CHANNEL), ("members", "device_type", DEVICE_TYPE),
                ("members", "status", USER_STATUS)]

# Key columns checked for repeats: the raw users feed and each staged key.
UNIQUE_KEYS = [("members", "user_id"), ("stg_users", "user_id"), ("stg_items", "item_key"),
               ("stg_search_events", "search_key"), ("stg_impressions", "impression_key"),
               ("stg_clicks", "click_key"), ("stg_purchases", "purchase_key"),
               ("stg_notifications", "notification_key"), ("stg_lifecycle_events", "event_key")]
