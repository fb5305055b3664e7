"""Tests for connected components and the similarity join against brute force, and for the matching rules using them."""

import random

from pyspark.sql import functions as F

from tests.support.tables import (
    create_df,
    make_order_line,
    create_raw_df,
    shop,
    values,
    write_source,
)
from tests.support.twins import run_reference_query
from tillhouse.functions.text import slugify
from tillhouse.matching.customers import customer_identity_clusters, cluster_households
from tillhouse.matching.products import (
    name_only_product_matches,
    cluster_products,
    product_identity_clusters,
)
from tillhouse.models.families import with_family_key, with_product_columns
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.components import cluster_members
from tillhouse.operators.similarity import similarity_join


def reference_connected_components(members, match_keys) -> dict:
    components = {member: {member} for member in members}
    first_member_by_key = {}
    for member, match_key in match_keys:
        merged = (
            components[member]
            | components[first_member_by_key.setdefault(match_key, member)]
        )
        components.update(dict.fromkeys(merged, merged))
    return {
        member: (min(component), len(component))
        for member, component in components.items()
    }


def reference_similarity_join(left, right, threshold) -> dict:
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in {*left, *right}
    }
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a in left
        for b in right
        if trigrams[a] and trigrams[b]
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def test_connected_components_handle_chains_stars_and_cycles(spark):
    rng = random.Random(7)
    members = [f"m{n}" for n in rng.sample(range(900), 900)]
    match_keys = [
        (members[n + step], f"chain{n}") for n in range(200) for step in (0, 1)
    ]
    match_keys += [(member, "hub") for member in members[300:600]]
    match_keys += [
        (rng.choice(members[600:]), f"t{rng.randrange(150)}") for _ in range(300)
    ]

    clustered_df = cluster_members(
        create_df(spark, "member string", [(member,) for member in members]),
        create_df(spark, "member string, trait string", match_keys),
        F.min("member"),
        F.count("*"),
    )

    assert values(clustered_df) == sorted(
        (m, *c) for m, c in reference_connected_components(members, match_keys).items()
    )


def test_households_match_on_email_either_phone_or_full_address(spark):
    # All contact details are synthetic test data.
    address = {"default_address_zip": "1", "default_address_country_code": "US"}
    accounts = [
        {"customer_id": "9", "email": "A@x.example", "phone": "(555) 010-0001"},
        {
            "customer_id": "10",
            "email": " a@x.example",
            "default_address_address1": "1 Elm",
            **address,
        },
        {"customer_id": "11", "default_address_phone": "555.010.0001"},
        {"customer_id": "12", "default_address_address1": "1 ELM ", **address},
        {"customer_id": "20", "email": " ", "phone": "000-000-0000", **address},
        {"customer_id": "21", "email": "", "phone": "0000000000", **address},
        {"customer_id": "22", "phone": "123456"},
        {"customer_id": "23", "phone": "123456", "email": "5550100001"},
    ]
    clusters = dict(
        values(
            cluster_households(
                create_raw_df(spark, "shopify_customers", accounts)
            ).drop("cluster_size")
        )
    )
    singletons = {customer_id: customer_id for customer_id in ("20", "21", "22", "23")}
    assert clusters == dict.fromkeys(("9", "10", "11", "12"), "10") | singletons


def test_renames_match_transitively_but_generic_and_symbol_names_do_not_match(spark):
    sku_name_pairs = [("a", "Moon"), ("b", " moon"), ("b", "Luna"), ("c", "LUNA")]
    sku_name_pairs += [("d", "Sticker"), ("e", "sticker"), ("f", "月"), ("g", "★")]
    lines_df = shop(
        spark, shopify_orders=[make_order_line("#1", *pair) for pair in sku_name_pairs]
    )["priced_lines"]
    matched = [(f"SKU|{sku}", "SKU|a", 3, 4) for sku in "abc"]
    singletons = [(f"SKU|{sku}", f"SKU|{sku}", 1, 1) for sku in "defg"]
    assert values(cluster_products(lines_df)) == matched + singletons


def test_long_chains_form_one_cluster_in_customer_and_product_jobs(spark, tmp_path):
    # All contact details are synthetic test data.
    accounts = [
        {
            "customer_id": str(n),
            "email": f"{n // 2}@x.example",
            "phone": f"555{(n + 1) // 2:07}",
        }
        for n in range(600)
    ]
    lines = [
        make_order_line("#1", f"sku{n // 2}", f"name {(n + 1) // 2}")
        for n in range(1200)
    ]
    source = write_source(tmp_path, shopify_customers=accounts, shopify_orders=lines)
    for job in (customer_identity_clusters, product_identity_clusters):
        assert values(job(spark, source), "cluster_size") == [(600,)] * 600


def test_families_and_clusters_respect_custom_product_key_rule(spark):
    sku_name_pairs = [
        ("misc-xl", "Moon"),
        ("pin-xl", "Star"),
        ("a", "Misc"),
        ("b", "misc"),
        ("c", "Pin"),
        ("d", "pin"),
    ]
    orders_df = create_raw_df(
        spark,
        "shopify_orders",
        [make_order_line("#1", *pair) for pair in sku_name_pairs],
    )
    warehouse = Warehouse.of(
        {
            "shopify_orders": orders_df,
            "shopify_products": create_raw_df(spark, "shopify_products", []),
        },
        ["misc"],
    )
    lines_df = warehouse["priced_lines"]
    products_df = warehouse["dim_products_historical"]

    for enriched_df in (
        with_family_key(lines_df, products_df),
        with_product_columns(lines_df, products_df, "product_family_key"),
    ):
        assert values(enriched_df, "sku", "product_family_key")[4:] == [
            ("misc-xl", "moon"),
            ("pin-xl", "pin"),
        ]
    assert values(
        cluster_products(lines_df).filter("cluster_size > 1"), "product_key"
    ) == [("SKU|c",), ("SKU|d",)]


def test_similarity_join_has_exact_scores_and_high_recall(spark):
    rng = random.Random(11)
    right = [
        "".join(rng.choices("abcdefgh_", k=rng.randrange(8, 60))) for _ in range(300)
    ]
    left = [text[rng.randrange(4) :] + "x" * rng.randrange(5) for text in right]
    long_text = "".join(rng.choices("abcdefghijklmnop", k=3000))
    left += ["", "ab", "abc", "月の\U0001f9e6うさぎ", long_text, long_text[:300]]
    right += ["", "ab", "abc", "月の\U0001f9e6うさぎ!", "different start " + long_text]

    input_dfs = (
        create_df(spark, "text string", [(text,) for text in (*texts, None)])
        for texts in (left, right)
    )
    pairs = values(similarity_join(*input_dfs, threshold=0.75))

    actual = {(a, b): score for a, b, score in pairs}
    expected = reference_similarity_join(left, right, 0.75)
    assert len(actual) == len(pairs) >= 0.98 * len(expected) > 200
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair in expected if pair[0] == pair[1])


def test_name_only_products_match_catalog_titles(spark, sample_source):
    families = {
        row["product_key"]: row
        for row in run_reference_query(sample_source, "product_family_map").to_pylist()
    }
    names = {
        families[product["product_key"]]["product_family_key"]
        for product in run_reference_query(
            sample_source, "dim_products_historical"
        ).to_pylist()
        if product["source_type"] == "order_only_name" and product["product_key"]
    }
    catalog_df = spark.createDataFrame(
        run_reference_query(sample_source, "dim_products").select(["sku", "title"])
    )
    min_sku_by_slug = dict(
        reversed(values(catalog_df.dropna().select(slugify("title"), "sku")))
    )
    expected = {
        (a, b, min_sku_by_slug[b], s)
        for (a, b), s in reference_similarity_join(names, min_sku_by_slug, 0.75).items()
    }

    actual = set(values(name_only_product_matches(spark, sample_source)))

    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 50
