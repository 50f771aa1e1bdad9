"""Grant audit and audit-log analysis on rows built here."""

from __future__ import annotations

from quarry.operators.privacy import analyze_audit_log, audit_grants


def test_grant_audit_finds_forbidden_columns(spark):
    # Roles, grants and the register below are made up for the test.
    grants = spark.createDataFrame([("analyst", "users", "city"), ("regional", "users", "email"),
                                    ("marketing", "posts", None), ("auditor", "users", None)],
                                   "role string, object string, column string")
    register = spark.createDataFrame([("users", "email", ["regional", "marketing"]),
                                      ("posts", "body", ["marketing"]), ("users", "city", [])],
                                     "object string, column string, forbidden_roles array<string>")
    matrix, hits = audit_grants(grants, register)
    assert sorted(tuple(r) for r in hits.collect()) == [("marketing", "posts", "body"), ("regional", "users", "email")]
    m = {(r.role, r.object): r.granted_columns for r in matrix.collect()}
    assert m[("marketing", "posts")] == ["*"] and m[("analyst", "users")] == ["city"]


def test_audit_log_lines_are_parsed(spark):
    # Log lines below are made up for the test.
    lines = spark.createDataFrame([
        ('2026-05-01 10:00:00 UTC [12] LOG:  AUDIT: SESSION,1,1,READ,SELECT,TABLE,public.users,'
         '"SELECT email, city FROM users",<none>',),
        ('2026-05-01 10:00:01 UTC [12] LOG:  AUDIT: SESSION,2,1,READ,SELECT,TABLE,public.posts,'
         '"SELECT title FROM posts",<none>',),
        ('2026-05-01 10:00:02 UTC [12] LOG:  connection received',),
    ], "value string")
    parsed, touched = analyze_audit_log(lines, ["email", "phone", "first_name"])
    assert parsed.count() == 2
    rows = touched.collect()
    assert len(rows) == 1 and rows[0].object_name == "public.users" and rows[0].pii_columns == ["email"]


def test_a_star_reads_every_personal_column(spark):
    # Statements below are made up for the test.
    statements = [("marts.users_000012", "SELECT * FROM marts.users_000012"), ("users", "select u.id, u.* from users u"),
                  ("users", "DELETE FROM users RETURNING *"), ("raw.users", "SELECT count(*) FROM raw.users"),
                  ("users", "SELECT id, 2 * age FROM users"), ("users", "SELECT id, ', *' AS note FROM users"),
                  ("raw.orders", "SELECT * FROM raw.orders"), ("users", "SELECT phone FROM users")]
    lines = spark.createDataFrame([(i, f'AUDIT: SESSION,1,1,READ,SELECT,TABLE,{name},"{text}",<none>')
                                   for i, (name, text) in enumerate(statements)], "n int, value string")
    held = spark.createDataFrame([("users", "email"), ("users", "phone"), ("users", "age"), ("orders", "store")],
                                 "object string, column string")
    _, touched = analyze_audit_log(lines, ["email", "phone"], object_columns=held)
    both = ["email", "phone"]
    assert {r.n: r.pii_columns for r in touched.collect()} == {0: both, 1: both, 2: both, 7: ["phone"]}
