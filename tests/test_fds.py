"""Choosing fragment columns from declared dependencies (no Spark)."""

import random
import time

import pytest

from normsmith.fds import (FD, bcnf_schemas, candidate_keys, check_names, closure, in_some_key,
                           lost_dependencies, minimal_cover, second_nf_schemas, third_nf_schemas)

RETAIL = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
          "customer_id", "country"]
SPEC = [FD.of("stock_code", ["description", "unit_price"]), FD.of("customer_id", "country"),
        FD.of("invoice_no", ["invoice_date", "customer_id"]),
        FD.of(["invoice_no", "stock_code"], "quantity")]
FOUR = [("stock_code", "description", "unit_price"), ("customer_id", "country"),
        ("invoice_no", "invoice_date", "customer_id"), ("invoice_no", "stock_code", "quantity")]


def test_closure_and_key():
    assert closure(["invoice_no"], SPEC) == {"invoice_no", "invoice_date", "customer_id", "country"}
    assert candidate_keys(RETAIL, SPEC) == [("invoice_no", "stock_code")]


def test_bcnf_gives_four_tables_in_declared_order():
    assert bcnf_schemas(RETAIL, SPEC) == FOUR


def test_bcnf_same_column_sets_when_order_changes():
    reordered = [SPEC[2], SPEC[1], SPEC[0], SPEC[3]]
    assert sorted(map(sorted, bcnf_schemas(RETAIL, reordered))) == sorted(map(sorted, FOUR))


def test_second_nf_moves_non_prime_closure():
    assert second_nf_schemas(RETAIL, SPEC) == [
        ("stock_code", "description", "unit_price"),
        ("invoice_no", "invoice_date", "customer_id", "country"),
        ("invoice_no", "stock_code", "quantity")]


def test_third_nf_synthesis_needs_no_key_table():
    assert third_nf_schemas(RETAIL, SPEC) == FOUR


def test_student_schema_key_is_student_id():
    cols = ["student_id", "student_name", "course", "instructor", "instructor_phone"]
    fds = [FD.of("student_id", "student_name"), FD.of("student_id", ["course", "instructor"]),
           FD.of("instructor", "instructor_phone")]
    assert candidate_keys(cols, fds) == [("student_id",)]
    assert bcnf_schemas(cols, fds) == [("instructor", "instructor_phone"),
                                       ("student_id", "student_name", "course", "instructor")]


def test_trivial_part_is_removed():
    assert bcnf_schemas(["a", "b", "c"], [FD.of("a", ["a", "b"]).nontrivial()]) == [("a", "b"), ("a", "c")]


def test_bcnf_can_lose_a_dependency():
    fds = [FD.of(["street", "city"], "zip"), FD.of("zip", "city")]
    schemas = bcnf_schemas(["street", "city", "zip"], fds)
    assert sorted(map(sorted, schemas)) == [["city", "zip"], ["street", "zip"]]
    assert lost_dependencies(fds, schemas) == [fds[0]]
    assert third_nf_schemas(["street", "city", "zip"], fds) == [("street", "city", "zip")]


def test_two_keys_are_already_third_normal_form():
    cols = ["id", "email", "name"]
    fds = [FD.of("id", ["email", "name"]), FD.of("email", ["id", "name"])]
    assert sorted(candidate_keys(cols, fds)) == [("email",), ("id",)]
    assert third_nf_schemas(cols, fds) == [("id", "email", "name")]
    assert bcnf_schemas(cols, fds) == [("id", "email", "name")]


def test_no_dependencies_gives_one_table():
    assert bcnf_schemas(["a", "b"], []) == [("a", "b")]


def test_unknown_column_is_refused_early():
    with pytest.raises(ValueError):
        check_names([FD.of("a", "zz")], ["a", "b"])


def test_minimal_cover_drops_redundant_dependency():
    fds = [FD.of("a", "b"), FD.of("b", "c"), FD.of("a", "c")]
    assert minimal_cover(fds, ["a", "b", "c"]) == [FD(("a",), ("b",)), FD(("b",), ("c",))]


def test_second_nf_repeats_no_fact_of_a_smaller_part():
    fds = [FD.of("a", "x"), FD.of("b", "y")]
    assert second_nf_schemas(list("abcxy"), fds) == [("a", "x"), ("b", "y"), ("a", "b", "c")]
    fds = [FD.of("a", "m"), FD.of(["m", "b"], "z")]  # a, b determine z only by way of m
    assert second_nf_schemas(list("abcmz"), fds) == [("a", "m"), ("a", "b", "z"), ("a", "b", "c")]


def test_membership_in_keys_equals_the_list_of_keys():
    rng = random.Random(1)
    for _ in range(300):
        columns = list("abcdef")
        fds = [FD.of(rng.sample(columns, rng.randint(1, 2)), rng.sample(columns, rng.randint(1, 2)))
               for _ in range(rng.randint(1, 6))]
        keys = candidate_keys(columns, fds)
        for _ in range(6):
            part = rng.sample(columns, rng.randint(1, 3))
            assert in_some_key(part, columns, fds) == any(set(part) <= set(k) for k in keys)


@pytest.mark.parametrize("form", [second_nf_schemas, third_nf_schemas, bcnf_schemas])
def test_wide_tables_plan_at_once(form):
    pairs = [FD.of(f"{x}{k}", f"{y}{k}") for k in range(14) for x, y in ("cn", "nc")]
    key = [f"k{i}" for i in range(20)]
    wide = [FD.of(k, f"x{i}") for i, k in enumerate(key)] + [FD.of(key, [f"y{i}" for i in range(20)])]
    for fds in (pairs, wide):
        columns = list(dict.fromkeys(c for fd in fds for c in fd.columns()))
        began = time.monotonic()
        assert {c for f in form(columns, fds) for c in f} == set(columns)
        assert time.monotonic() - began < 1
