"""User and post jobs: flattening API payloads, change-driven user history,
integration with posts, data tests and privacy releases.

User loads deliver every user at each load; the newest state per user is a
keyed aggregate pick (no window over a possibly large user group), and the
history keeps a version only when a tracked field changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions import collapse_spaces, format_key, mask_email, mask_phone, mask_text, short_code, title_case, \
    utc_date
from quarry.functions.numeric import exact_mean, money
from quarry.functions.text import split_name
from quarry.operators.modeling import extend_keys, scd2_on_change
from quarry.operators.privacy import (MASK, MONTH, NULL, RAW, REDACT, column_policy, generalize_month,
                                      generalize_thousands, role_view, row_policy, small_groups)
from quarry.operators.quality import check_references
from quarry.operators.relational import first_per_key
from quarry.session import new_run_dir, write_table

TRACKED = ["email", "city", "street_name", "street_number", "first_name", "last_name"]
ROLES = ["auditor", "analyst", "marketing"]
# Role matrix of the user view: column -> role -> action (first matching role wins).
USER_POLICY = {
    "user_id": {"auditor": RAW, "analyst": RAW, "marketing": RAW},
    "first_name": {"auditor": RAW, "analyst": MASK, "marketing": NULL},
    "last_name": {"auditor": RAW, "analyst": MASK, "marketing": NULL},
    "email": {"auditor": RAW, "analyst": MASK, "marketing": REDACT},
    "city": {"auditor": RAW, "analyst": MASK, "marketing": RAW},
    "country": {"auditor": RAW, "analyst": RAW, "marketing": RAW},
    "registered": {"auditor": RAW, "analyst": MONTH, "marketing": MONTH},
}
POST_POLICY = {
    "post_id": {"auditor": RAW, "analyst": RAW, "marketing": RAW},
    "user_id": {"auditor": RAW, "analyst": RAW, "marketing": RAW},
    "author_name": {"auditor": RAW, "analyst": MASK, "marketing": NULL},
    "title": {"auditor": RAW, "analyst": RAW, "marketing": NULL},
    "body": {"auditor": RAW, "analyst": RAW, "marketing": NULL},
    "body_length": {"auditor": RAW, "analyst": RAW, "marketing": RAW},
}
# Columns the regional manager role may read.
REGIONAL_GRANTS = ["user_id", "city", "country", "registered_at"]
REGIONAL_COUNTRY = "Latvia"
K_ANONYMITY = 3
# PII register: column -> (class, action). Direct identifiers are masked or suppressed,
# indirect ones generalized, the rest kept.
PII_REGISTER = {
    "user_id": ("none", RAW),
    "first_name": ("direct", MASK),
    "last_name": ("direct", MASK),
    "email": ("direct", MASK),
    "phone": ("direct", NULL),
    "city": ("indirect", MASK),
    "postcode": ("indirect", "thousands"),
    "country": ("none", RAW),
    "registered_at": ("indirect", MONTH),
}


def flatten_users(user_loads: DataFrame) -> DataFrame:
    """Nested user payloads as flat columns."""
    return user_loads.select(
        "user_id", "uuid", F.col("name.first").alias("first_name"), F.col("name.last").alias("last_name"), "email",
        "phone", F.col("location.street.number").alias("street_number"),
        F.col("location.street.name").alias("street_name"), F.col("location.city").alias("city"),
        F.col("location.state").alias("state"), F.col("location.country").alias("country"),
        F.col("location.postcode").alias("postcode"), "registered_at", "loaded_at")


def newest_users(spark: SparkSession, root: str) -> DataFrame:
    """The newest loaded row of each user."""
    return first_per_key(flatten_users(tables.read(spark, root, "user_loads")), ["user_id"], ["loaded_at"],
                         descending=True)


def first_post_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each post once: its earliest copy."""
    p = tables.read(spark, root, "posts").select("post_id", "user_id", "title", "body", "loaded_at")
    return first_per_key(p, ["post_id"], ["loaded_at"])


def user_history_of(user_loads: DataFrame) -> DataFrame:
    flat = flatten_users(user_loads).dropDuplicates(["user_id", "loaded_at"])
    v = scd2_on_change(flat, "user_id", "loaded_at", TRACKED, open_end=None, close_day_before=False)
    return v.select("user_id", "valid_from", "valid_to", "email", "first_name", "last_name", "city", "street_name",
                    "street_number")


def user_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Check-strategy snapshot: a new version only when a tracked column changes; open versions end NULL."""
    return user_history_of(tables.read(spark, root, "user_loads"))


def current_and_previous(history: DataFrame) -> DataFrame:
    """The open version of each user beside the most recently closed one."""
    cur = history.where(F.col("valid_to").isNull())
    prev = (history.where(F.col("valid_to").isNotNull()).groupBy("user_id")
            .agg(F.max_by(F.struct("city", "street_name", "email"), "valid_to").alias("p")))
    return cur.join(prev, "user_id", "left").select(
        "user_id", "city", "street_name", "email", F.col("p.city").alias("previous_city"),
        F.col("p.street_name").alias("previous_street_name"), F.col("p.email").alias("previous_email"),
        F.col("valid_from").alias("changed_at"))


def user_current_previous(spark: SparkSession, root: str) -> DataFrame:
    return current_and_previous(user_snapshot_history(spark, root))


def user_activity_report(spark: SparkSession, root: str) -> DataFrame:
    users = user_current_previous(spark, root).select("user_id", "city", "previous_city")
    posts = first_post_copies(spark, root)
    stats = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("post_count"),
        money(exact_mean(F.length("body")), 12, 2).alias("avg_body_length"),
        F.max("loaded_at").alias("last_post_loaded_at"))
    j = users.join(stats, "user_id", "left")
    return j.select("user_id", "city", "previous_city",
                    F.coalesce("post_count", F.lit(0)).cast("bigint").alias("post_count"),
                    F.coalesce("avg_body_length", F.lit(0).cast("decimal(12,2)")).alias("avg_body_length"),
                    "last_post_loaded_at")


def user_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    u = newest_users(spark, root)
    first, last = title_case(collapse_spaces("first_name")), title_case(collapse_spaces("last_name"))
    email = F.lower(F.trim("email"))
    return u.select("user_id", first.alias("first_name"), last.alias("last_name"),
                    F.concat(first, F.lit(" "), last).alias("full_name"), email.alias("email"),
                    format_key("USR-", F.col("user_id"), 6).alias("user_code"),
                    short_code(F.col("user_id"), email).alias("short_code"))


def user_email_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose raw e-mail lacks the shape ``x@y.z``; NULL passes."""
    u = flatten_users(tables.read(spark, root, "user_loads"))
    return u.where(F.col("email").isNotNull() & ~F.col("email").like("%_@_%._%")).select("user_id", "loaded_at",
                                                                                        "email")


def orphan_posts_check(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose author never appears in a user load; empty is a pass."""
    users = tables.read(spark, root, "user_loads").select("user_id")
    return check_references(first_post_copies(spark, root), users, "user_id").select("post_id", "user_id")


def user_post_integration(spark: SparkSession, root: str) -> DataFrame:
    """Posts fact with author fields; user history, the insert-only posts table and the orphan test are written."""
    run_dir = new_run_dir(spark, "user-post-integration")
    write_table(user_snapshot_history(spark, root), f"{run_dir}/user_history")
    users = newest_users(spark, root).select(
        "user_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("author_name"),
        F.lower(F.trim("email")).alias("author_email"), F.col("city").alias("author_city"))
    posts = write_table(first_post_copies(spark, root), f"{run_dir}/posts")
    write_table(orphan_posts_check(spark, root), f"{run_dir}/orphan_posts_test")
    return posts.join(users, "user_id", "left").select(
        "post_id", "user_id", "title", "body", F.length("body").alias("body_length"), "loaded_at", "author_name",
        "author_email", "author_city")


def user_masked_release(spark: SparkSession, root: str) -> DataFrame:
    u = newest_users(spark, root)
    return u.select("user_id", mask_text("first_name").alias("first_name_masked"),
                    mask_text("last_name").alias("last_name_masked"), mask_email("email").alias("email_masked"),
                    mask_phone("phone").alias("phone_masked"), mask_text("city").alias("city_masked"))


def user_generalized_release(spark: SparkSession, root: str) -> DataFrame:
    u = newest_users(spark, root)
    none = F.lit(None).cast("string")
    return u.select("user_id", generalize_month("registered_at").alias("registered_month"),
                    generalize_thousands(F.col("postcode")).alias("postcode_block"), "country",
                    none.alias("email"), none.alias("phone"), none.alias("full_name"))


def users_for_roles(spark: SparkSession, root: str) -> DataFrame:
    return newest_users(spark, root).withColumn("registered", utc_date("registered_at"))


def user_role_view_for(spark: SparkSession, root: str, role: str) -> DataFrame:
    v = role_view(users_for_roles(spark, root), USER_POLICY, role, kinds={"email": "email"},
                  casts={"user_id": "bigint", "registered": "date"})
    return v.select(F.lit(role).alias("role"), *USER_POLICY.keys())


def user_role_view(spark: SparkSession, root: str) -> DataFrame:
    """The user view of each role, stacked with a role column."""
    out = None
    for role in ROLES:
        part = user_role_view_for(spark, root, role)
        out = part if out is None else out.unionByName(part)
    return out


def post_role_view(spark: SparkSession, root: str) -> DataFrame:
    posts = first_post_copies(spark, root)
    authors = newest_users(spark, root).select(
        "user_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("author_name"))
    p = posts.join(authors, "user_id", "left").withColumn("body_length", F.length("body"))
    out = None
    for role in ROLES:
        part = role_view(p, POST_POLICY, role, casts={"post_id": "bigint", "user_id": "bigint", "body_length": "int"})
        part = part.select(F.lit(role).alias("role"), *POST_POLICY.keys())
        out = part if out is None else out.unionByName(part)
    return out


def regional_row_policy(spark: SparkSession, root: str) -> DataFrame:
    u = row_policy(newest_users(spark, root), "country", REGIONAL_COUNTRY)
    return column_policy(u, REGIONAL_GRANTS)


def column_grant_policy(spark: SparkSession, root: str) -> DataFrame:
    """The regional manager's granted columns of the newest users (other columns raise an error)."""
    return column_policy(newest_users(spark, root), REGIONAL_GRANTS, REGIONAL_GRANTS)


def apply_pii_register(df: DataFrame, register: dict[str, tuple[str, str]]) -> DataFrame:
    """Mask, generalize, suppress or keep each registered column by its class; unregistered columns are dropped."""
    cols = []
    for c, (_, action) in register.items():
        if action == "thousands":
            cols.append(generalize_thousands(F.col(c)).alias(c))
        elif action == MASK:
            cols.append((mask_email(c) if c == "email" else mask_text(c)).alias(c))
        elif action == MONTH:
            cols.append(generalize_month(F.col(c)).alias(c))
        elif action == NULL:
            cols.append(F.lit(None).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def pii_register_release(spark: SparkSession, root: str) -> DataFrame:
    return apply_pii_register(newest_users(spark, root), PII_REGISTER)


def post_activity_release(spark: SparkSession, root: str) -> DataFrame:
    """Posting activity per country only: distinct authors, posts, first and last post dates."""
    posts = first_post_copies(spark, root)
    users = newest_users(spark, root).select("user_id", "country")
    j = posts.join(users, "user_id", "left")
    return j.groupBy("country").agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("posts"),
                                    utc_date(F.min("loaded_at")).alias("first_post_date"),
                                    utc_date(F.max("loaded_at")).alias("last_post_date"))


def small_group_report(spark: SparkSession, root: str) -> DataFrame:
    u = newest_users(spark, root).withColumn("registered_year", F.year(utc_date("registered_at")))
    return small_groups(u, ["country", "postcode", "registered_year"], "user_id", K_ANONYMITY).select(
        "country", "postcode", F.col("registered_year").cast("int").alias("registered_year"), "people")


def load_customers(listed: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer dimension of a list (customer_id, full_name, city), and the key registry for the next load.

    ``keys`` (customer_id, customer_key) is the registry of earlier loads: customers keep their key for good.
    """
    keys = write_table(extend_keys(keys, listed, "customer_id", "customer_key"), f"{new_run_dir(listed.sparkSession, 'customer-keys')}/keys")
    first, last = split_name(F.col("full_name"))
    return listed.join(keys, "customer_id").select("customer_key", "customer_id", first.alias("first_name"), last.alias("last_name"), "city"), keys


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customers with dense keys, and their full names split into first and last name."""
    newest = first_per_key(tables.read(spark, root, "user_loads").select("user_id", "loaded_at", "name", "location"), ["user_id"], ["loaded_at"],
                           descending=True)
    full = F.when(F.coalesce("name.first", "name.last").isNotNull(), F.concat_ws(" ", "name.first", "name.last"))
    listed = newest.select(F.col("user_id").alias("customer_id"), full.alias("full_name"), F.col("location.city").alias("city"))
    return load_customers(listed, spark.createDataFrame([], "customer_id bigint, customer_key bigint"))[0]


# --------------------------------------------------------------------------- the same results as DuckDB SQL (checked by tests)

NEWEST_USERS_SQL_CTE = """
WITH u AS (SELECT user_id, name.first AS first_name, name.last AS last_name, email, phone, location.street.number AS street_number,
                  location.street.name AS street_name, location.city AS city, location.country AS country,
                  location.postcode AS postcode, registered_at, loaded_at FROM user_loads),
nu AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY loaded_at DESC) AS rn FROM u) WHERE rn = 1),
fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY loaded_at) AS rn FROM posts) WHERE rn = 1),
hist AS (
  SELECT user_id, loaded_at AS valid_from, LEAD(loaded_at) OVER (PARTITION BY user_id ORDER BY loaded_at) AS valid_to, email,
         first_name, last_name, city, street_name, street_number
  FROM (SELECT *, LAG((email, city, street_name, street_number, first_name, last_name))
                    OVER (PARTITION BY user_id ORDER BY loaded_at) AS prev,
               ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY loaded_at) AS k
        FROM (SELECT DISTINCT ON (user_id, loaded_at) * FROM u))
  WHERE k = 1 OR prev IS DISTINCT FROM (email, city, street_name, street_number, first_name, last_name))
"""

USER_SNAPSHOT_HISTORY_SQL = NEWEST_USERS_SQL_CTE + "SELECT * FROM hist"

USER_CURRENT_PREVIOUS_SQL = NEWEST_USERS_SQL_CTE + """
, prev AS (SELECT user_id, arg_max_null(city, valid_to) AS previous_city, arg_max_null(street_name, valid_to) AS previous_street_name,
                  arg_max_null(email, valid_to) AS previous_email FROM hist WHERE valid_to IS NOT NULL GROUP BY 1)
SELECT h.user_id, h.city, h.street_name, h.email, p.previous_city, p.previous_street_name, p.previous_email, h.valid_from AS changed_at
FROM hist h LEFT JOIN prev p USING (user_id) WHERE h.valid_to IS NULL
"""

USER_ACTIVITY_REPORT_SQL = NEWEST_USERS_SQL_CTE + """
, prev AS (SELECT user_id, arg_max_null(city, valid_to) AS previous_city FROM hist WHERE valid_to IS NOT NULL GROUP BY 1),
st AS (SELECT user_id, COUNT(*) AS n, SUM(length(body)) AS chars, MAX(loaded_at) AS last_post FROM fp GROUP BY 1)
SELECT h.user_id, h.city, p.previous_city, COALESCE(st.n, 0) AS post_count,
       CAST(COALESCE(((200 * st.chars + st.n) // (2 * st.n)) / 100.0, 0) AS DECIMAL(12,2)) AS avg_body_length,
       st.last_post AS last_post_loaded_at
FROM hist h LEFT JOIN prev p USING (user_id) LEFT JOIN st USING (user_id) WHERE h.valid_to IS NULL
"""

USER_EMAIL_CHECK_SQL = """
SELECT user_id, loaded_at, email FROM user_loads WHERE email IS NOT NULL AND NOT email LIKE '%_@_%._%'
"""

ORPHAN_POSTS_CHECK_SQL = NEWEST_USERS_SQL_CTE + """
SELECT post_id, user_id FROM fp WHERE user_id NOT IN (SELECT user_id FROM user_loads)
"""

USER_POST_INTEGRATION_SQL = NEWEST_USERS_SQL_CTE + """
SELECT post_id, fp.user_id, title, body, CAST(length(body) AS INTEGER) AS body_length, fp.loaded_at,
       nu.first_name || ' ' || nu.last_name AS author_name, lower(trim(nu.email)) AS author_email, nu.city AS author_city
FROM fp LEFT JOIN nu USING (user_id)
"""

USER_MASKED_RELEASE_SQL = NEWEST_USERS_SQL_CTE + """
SELECT user_id,
       CASE WHEN first_name IS NULL THEN NULL ELSE left(first_name, 1) || repeat('*', greatest(length(first_name) - 1, 0)) END AS first_name_masked,
       CASE WHEN last_name IS NULL THEN NULL ELSE left(last_name, 1) || repeat('*', greatest(length(last_name) - 1, 0)) END AS last_name_masked,
       CASE WHEN email IS NULL OR strpos(email, '@') <= 1 THEN '***'
            ELSE left(email, 1) || '***@' || substr(email, strpos(email, '@') + 1) END AS email_masked,
       left(phone, 4) || ' *** ' || right(phone, 2) AS phone_masked,
       CASE WHEN city IS NULL THEN NULL ELSE left(city, 1) || repeat('*', greatest(length(city) - 1, 0)) END AS city_masked
FROM nu
"""

USER_GENERALIZED_RELEASE_SQL = NEWEST_USERS_SQL_CTE + """
SELECT user_id, CAST(date_trunc('month', CAST(timezone('UTC', registered_at) AS DATE)) AS DATE) AS registered_month,
       CASE WHEN regexp_full_match(postcode, '[0-9]+') THEN CAST(CAST(postcode AS BIGINT) // 1000 * 1000 AS INTEGER) END AS postcode_block,
       country, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone, CAST(NULL AS VARCHAR) AS full_name
FROM nu
"""

REGIONAL_ROW_POLICY_SQL = NEWEST_USERS_SQL_CTE + """
SELECT user_id, city, country, registered_at FROM nu WHERE country = 'Latvia'
"""

POST_ACTIVITY_RELEASE_SQL = NEWEST_USERS_SQL_CTE + """
SELECT nu.country, COUNT(DISTINCT fp.user_id) AS users, COUNT(*) AS posts,
       CAST(timezone('UTC', MIN(fp.loaded_at)) AS DATE) AS first_post_date, CAST(timezone('UTC', MAX(fp.loaded_at)) AS DATE) AS last_post_date
FROM fp LEFT JOIN nu USING (user_id) GROUP BY 1
"""

SMALL_GROUP_REPORT_SQL = NEWEST_USERS_SQL_CTE + """
SELECT country, postcode, CAST(year(timezone('UTC', registered_at)) AS INTEGER) AS registered_year, COUNT(DISTINCT user_id) AS people
FROM nu GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT user_id) < 3
"""


def email_key(c) -> "F.Column":
    """The join key of e-mail sources: trimmed and lower-cased, blank as NULL."""
    return F.nullif(F.lower(F.trim(c if not isinstance(c, str) else F.col(c))), F.lit(""))


def user_profile(users: DataFrame, status: DataFrame, preferences: DataFrame, loyalty: DataFrame,
                 order_col: str = "updated_at") -> DataFrame:
    """Users joined with status, preference and loyalty sources on the normalized e-mail.

    Each source is first cut to one row per normalized key (its newest by
    ``order_col``), so keys that collide after normalizing cannot multiply
    users. ``has_missing_data`` flags users that some source does not cover.
    """
    def one_per_key(src: DataFrame, cols: list[str]) -> DataFrame:
        keyed = src.withColumn("email_key", email_key("email")).where(F.col("email_key").isNotNull())
        return first_per_key(keyed.select("email_key", order_col, *cols), ["email_key"], [order_col],
                             descending=True).drop(order_col)

    s = one_per_key(status, ["account_status", "source_system"]).withColumn("__s", F.lit(True))
    p = one_per_key(preferences, ["newsletter_opt_in", "preferred_channel"]).withColumn("__p", F.lit(True))
    lo = one_per_key(loyalty, ["loyalty_tier", "risk_level"]).withColumn("__l", F.lit(True))
    u = users.withColumn("email_key", email_key("email"))
    j = u.join(s, "email_key", "left").join(p, "email_key", "left").join(lo, "email_key", "left")
    missing = F.col("__s").isNull() | F.col("__p").isNull() | F.col("__l").isNull()
    return j.select("user_id", F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
                    F.col("email_key").alias("email"), "city", "account_status", "source_system", "newsletter_opt_in",
                    "preferred_channel", "loyalty_tier", "risk_level", missing.alias("has_missing_data"))


def profile_counts(profiles: DataFrame) -> DataFrame:
    """Users per account status and preferred channel (NULL where a source is missing)."""
    return profiles.groupBy("account_status", "preferred_channel").agg(F.count(F.lit(1)).alias("users"))

USER_ROLE_VIEW_SQL = NEWEST_USERS_SQL_CTE + """
, m AS (SELECT *, CASE WHEN first_name IS NULL THEN NULL ELSE left(first_name, 1) || repeat('*', greatest(length(first_name) - 1, 0)) END AS mf,
               CASE WHEN last_name IS NULL THEN NULL ELSE left(last_name, 1) || repeat('*', greatest(length(last_name) - 1, 0)) END AS ml,
               CASE WHEN email IS NULL OR strpos(email, '@') <= 1 THEN '***'
                    ELSE left(email, 1) || '***@' || substr(email, strpos(email, '@') + 1) END AS me,
               CASE WHEN city IS NULL THEN NULL ELSE left(city, 1) || repeat('*', greatest(length(city) - 1, 0)) END AS mc,
               CAST(timezone('UTC', registered_at) AS DATE) AS reg FROM nu)
SELECT 'auditor' AS role, user_id, first_name, last_name, email, city, country, reg AS registered FROM m
UNION ALL SELECT 'analyst', user_id, mf, ml, me, mc, country, CAST(date_trunc('month', reg) AS DATE) FROM m
UNION ALL SELECT 'marketing', user_id, NULL, NULL, 'REDACTED', city, country, CAST(date_trunc('month', reg) AS DATE) FROM m
"""

POST_ROLE_VIEW_SQL = NEWEST_USERS_SQL_CTE + """
, p AS (SELECT fp.post_id, fp.user_id, nu.first_name || ' ' || nu.last_name AS author_name, fp.title, fp.body,
               CAST(length(fp.body) AS INTEGER) AS body_length FROM fp LEFT JOIN nu USING (user_id))
SELECT 'auditor' AS role, post_id, user_id, author_name, title, body, body_length FROM p
UNION ALL SELECT 'analyst', post_id, user_id,
       CASE WHEN author_name IS NULL THEN NULL ELSE left(author_name, 1) || repeat('*', greatest(length(author_name) - 1, 0)) END,
       title, body, body_length FROM p
UNION ALL SELECT 'marketing', post_id, user_id, NULL, NULL, NULL, body_length FROM p
"""

COLUMN_GRANT_POLICY_SQL = NEWEST_USERS_SQL_CTE + "SELECT user_id, city, country, registered_at FROM nu"

USER_NAME_NORMALIZE_SQL = NEWEST_USERS_SQL_CTE + r"""
, c AS (SELECT user_id, lower(regexp_replace(trim(first_name), '\s+', ' ', 'g')) AS f,
               lower(regexp_replace(trim(last_name), '\s+', ' ', 'g')) AS l, email FROM nu),
t AS (SELECT user_id, email,
             array_to_string(list_transform(string_split(f, ''), lambda ch, i: CASE WHEN i = 1
                 OR NOT regexp_full_match(string_split(f, '')[i - 1], '[\p{L}\p{N}]') THEN upper(ch) ELSE ch END), '') AS fn,
             array_to_string(list_transform(string_split(l, ''), lambda ch, i: CASE WHEN i = 1
                 OR NOT regexp_full_match(string_split(l, '')[i - 1], '[\p{L}\p{N}]') THEN upper(ch) ELSE ch END), '') AS ln
      FROM c)
SELECT user_id, fn AS first_name, ln AS last_name, fn || ' ' || ln AS full_name, lower(trim(email)) AS email,
       'USR-' || CASE WHEN length(CAST(user_id AS VARCHAR)) >= 6 THEN CAST(user_id AS VARCHAR)
                      ELSE lpad(CAST(user_id AS VARCHAR), 6, '0') END AS user_code,
       upper(substr(md5(CAST(user_id AS VARCHAR) || lower(trim(email))), 1, 8)) AS short_code
FROM t
"""

PII_REGISTER_RELEASE_SQL = NEWEST_USERS_SQL_CTE + """
SELECT user_id,
       CASE WHEN first_name IS NULL THEN NULL ELSE left(first_name, 1) || repeat('*', greatest(length(first_name) - 1, 0)) END AS first_name,
       CASE WHEN last_name IS NULL THEN NULL ELSE left(last_name, 1) || repeat('*', greatest(length(last_name) - 1, 0)) END AS last_name,
       CASE WHEN email IS NULL OR strpos(email, '@') <= 1 THEN '***'
            ELSE left(email, 1) || '***@' || substr(email, strpos(email, '@') + 1) END AS email,
       CAST(NULL AS VARCHAR) AS phone,
       CASE WHEN city IS NULL THEN NULL ELSE left(city, 1) || repeat('*', greatest(length(city) - 1, 0)) END AS city,
       CASE WHEN regexp_full_match(postcode, '[0-9]+') THEN CAST(CAST(postcode AS BIGINT) // 1000 * 1000 AS INTEGER) END AS postcode,
       country, CAST(date_trunc('month', CAST(timezone('UTC', registered_at) AS DATE)) AS DATE) AS registered_at
FROM nu
"""

CUSTOMER_DIMENSION_SQL = """
WITH u AS (SELECT user_id, location.city AS city, trim(CASE WHEN name.first IS NULL THEN name.last WHEN name.last IS NULL THEN name.first
                  ELSE name.first || ' ' || name.last END) AS full_name,
                  ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY loaded_at DESC) AS rn FROM user_loads)
SELECT ROW_NUMBER() OVER (ORDER BY user_id) AS customer_key, user_id AS customer_id, split_part(full_name, ' ', 1) AS first_name,
       CASE WHEN full_name IS NOT NULL THEN trim(regexp_extract(full_name, '^[^ ]*(.*)$', 1)) END AS last_name, city
FROM u WHERE rn = 1
"""
