"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import re

from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.decontamination import (
    drop_contaminated,
    find_contaminated,
    find_leak_classes,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} ripe apples from {}. If {} gives half of the apples back to {}, "
    "how many apples does {} carry home?"
)


def make_question(buyer, seller, distance="3", unit="miles", count="12"):
    return QUESTION_TEMPLATE.format(
        buyer, distance, unit, count, seller, buyer, seller, buyer
    )


def test_sample_leaks_match_13_gram_overlap(spark, sample_tables):
    def get_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    items = {
        row.item_id: get_ngrams(row.text)
        for row in queries.read_table(spark, sample_tables, "benchmark").collect()
    }
    docs = {
        row.doc_id: get_ngrams(row.text)
        for row in queries.read_table(spark, sample_tables, "documents").collect()
    }
    expected = {
        (doc_id, item_id)
        for doc_id, doc_ngrams in docs.items()
        for item_id, item_ngrams in items.items()
        if doc_ngrams & item_ngrams
    }
    actual = queries.benchmark_leaks(spark, sample_tables).collect()
    assert expected and sorted(row[:2] for row in actual) == sorted(expected)


def test_flags_copies_and_consistent_variants_but_not_near_misses(spark):
    passage = generate_text(5, 40)
    items = [
        (1, make_question("Tom", "Ann")),
        (9, make_question("Tom", "Ann")),
        (2, passage),
        (3, "What is 17 plus 25 squared?"),
    ]
    items += [
        (4, "ta re"),
        (5, None),
        (6, ""),
        (None, generate_text(6, 30)),
        (2, passage),
    ]
    cases = [
        (make_question("Tom", "Ann"), (1, False)),
        (make_question("Tom", "Ann").upper().replace(" ", "\n* "), (1, False)),
        (make_question("Mary Jo", "Özlem", "1,250.5", "km", "twenty-four"), (1, True)),
        (
            make_question("Eve", "Bob", "7") + " " + make_question("Bob", "Eve", "8"),
            (1, True),
        ),
        (QUESTION_TEMPLATE.format("Al", 3, "miles", 12, "Bo", "Cy", "Di", "Ed"), None),
        (replace_random_words(passage, 1, 2), (2, False)),
        (" ".join(passage.split()[5:18]), (2, False)),
        (" ".join(passage.split()[5:17]), None),
        ("what is 4 plus 9 squared", (3, True)),
        (generate_text(6, 30), None),
    ]
    texts = [
        f"{generate_text(seed, 30, 'bb')} {text} {generate_text(seed, 9, 'cc')}"
        for seed, (text, _) in enumerate(cases)
    ]
    texts += [f"{EDGE_CASE_TEXTS[-1]} {passage}", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts).withColumns({"item_id": lit(0), "id": lit("mine")})
    docs = docs.union(docs).union(docs.withColumn("doc_id", lit(None)))

    leaks = find_leaks(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    expected = [(doc_id, *leak) for doc_id, (_, leak) in enumerate(cases) if leak] + [
        (len(cases), 2, False)
    ]
    duplicate_item_leaks = [
        (doc_id, 9, reparameterised)
        for doc_id, item_id, reparameterised in expected
        if item_id == 1
    ]
    assert sorted(
        leaks.select("doc_id", "item_id", "reparameterised").collect()
    ) == sorted(expected + duplicate_item_leaks)
    decontaminated = drop_contaminated(docs, leaks)
    assert decontaminated.columns == docs.columns and decontaminated.count() == 3 * len(
        texts
    ) - 2 * len(expected)


def test_detects_reparameterised_questions_with_many_numbers_and_units(spark):
    items = [
        "Tom drove 60 miles in 2 hours and 30 miles in 1 hour. What was his average speed?",
        "Add 5 kg 300 grams to 2 kg 900 grams and 7 kg 100 grams.",
        "Convert 5 miles to km.",
        "Ann 3 Ben 4 Cy 5 Di 6 Ed 7 Flo 8 Gus 9 are the marks, so who came last in the class?",
        "Add 3 hours 20 minutes + 4 hours 50 minutes",
    ]
    cases = [
        (
            "Bob drove 80 km in 3 hours and 50 km in 4 hours. What was his average speed?",
            (0, 18, 18),
        ),
        (
            "Bob drove 80 km in 3 hours and 50 km in 4 hours. How fast was he?",
            (0, 13, 18),
        ),
        (
            "Bob drove 7 km in 7 km and 7 km in 4 hours. What was his average speed?",
            None,
        ),
        (
            "Add 6 pounds 3 ounces to 1 pounds 9 ounces and 8 pounds 2 ounces.",
            (1, 15, 15),
        ),
        ("Convert 12 feet to meters.", (2, 5, 5)),
        ("Leeds 11 York 12 Bath 13 Hull 14 Ely 15 Rye 16 Wells 17", None),
        ("Add 2 weeks 5 days + 6 weeks 1 days", (4, 9, 9)),
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(n, 30, 'bb')} {text} {generate_text(n, 9, 'cc')}"
            for n, (text, _) in enumerate(cases)
        ],
    )
    leaks = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA))
    assert sorted(leaks.collect()) == [
        (doc_id, *leak, True) for doc_id, (_, leak) in enumerate(cases) if leak
    ]


def test_leak_classes_cover_shared_wording_without_quadratic_pairs(spark):
    prefix = generate_text(1, 9)
    suffix = generate_text(2, 9)
    instruction = generate_text(3, 15)
    items = [f"{prefix} {generate_text(100 + n, 20)}" for n in range(20)]
    items += [f"{generate_text(200 + n, 20)} {suffix}" for n in range(20)]
    items += [f"{instruction} {generate_text(300 + n, 20)}" for n in range(20)]
    items += [make_question("Tom", "Ann", count=str(n)) for n in range(20)]
    items += [
        f"{prefix} {generate_text(4, 20)} {suffix}",
        QUESTION_TEMPLATE.format("Al", 3, "miles", 12, "Bo", "Cy", "Di", "Ed"),
    ]
    cases = {
        "both ends of item 80": f"{prefix} {generate_text(5, 20, 'bb')} {suffix}",
        "the slots of item 81": QUESTION_TEMPLATE.format(
            "Uma", 9, "km", 4, "Vi", "Wes", "Xia", "Yo"
        ),
        "all of item 57": items[57],
        "the instruction": instruction,
        "too little of it": " ".join(instruction.split()[:12]),
        "the opening": prefix,
    }
    docs = documents(
        spark,
        [
            f"{generate_text(n, n, 'bb')} {text}"
            for n, text in enumerate([*cases.values()] * 5)
        ],
    )
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)

    leaked_items_by_case = [[80], [81], range(40, 60), range(40, 60), [], []]
    expected_pairs = [
        (doc_id, item_id)
        for doc_id in range(30)
        for item_id in leaked_items_by_case[doc_id % 6]
    ]
    class_leaks, class_members = find_leak_classes(docs, benchmark)
    assert (
        sorted(
            class_leaks.join(class_members, "class_id")
            .select("doc_id", "item_id")
            .collect()
        )
        == expected_pairs
    )
    assert class_leaks.count() < len(expected_pairs) / 4
    contaminated_ids = [doc_id for doc_id in range(30) if doc_id % 6 < 4]
    assert (
        sorted(row.doc_id for row in find_contaminated(docs, benchmark).collect())
        == contaminated_ids
    )


def test_reports_leak_for_every_variant_of_a_question(spark):
    items = [
        *(make_question("Tom", "Ann", count=str(100 + n)) for n in range(20)),
        generate_text(5, 40),
    ]
    variant = make_question("Eve", "Bob", "7", "km", "55")
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Al", 7, "km", 55, "Bo", "Cy", "Di", "Ed"
    )
    docs = documents(
        spark, [variant, f"{items[20]} {variant}", items[15], inconsistent_variant]
    )
    leaks = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA))
    expected = [
        (doc_id, n, (doc_id, n) != (2, 15)) for doc_id in range(3) for n in range(20)
    ] + [(1, 20, False)]
    assert sorted(
        leaks.select("doc_id", "item_id", "reparameterised").collect()
    ) == sorted(expected)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    docs = documents(spark, [generate_text(1, 20)])
    items = spark.createDataFrame([(1, generate_text(1, 20))], ITEM_SCHEMA)
    assert (
        find_leaks(docs.limit(0), items).collect()
        == find_leaks(docs, items.limit(0)).collect()
        == []
    )
