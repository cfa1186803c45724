"""All credentials here are made up for the tests."""

import random

from pyspark.sql import functions as F

from tagwarden.llm import secrets

HEX = "0123456789abcdef"


def test_rules_follow_their_definitions(texts):
    rows = [None, "", 'Password = "abcdefgh" x', "token=short token: longenough1", "token=token:abcdefghij", "é AKIA1234567890AB",
            "AKIA12", HEX * 2, HEX[:15] * 2, "api_key=" + HEX * 2, "ſecret=abcdefghijk", "x" * 300_000 + " passwd=12345678"]
    found = [r[0] for r in texts(rows).select(secrets.secret_spans(F.col("text"))).collect()]
    assert [[tuple(s) for s in row] for row in found] == [
        [], [], [("assign", 0, 20)], [("assign", 12, 30)], [], [("access", 2, 18)], [], [("hex", 0, 32)], [],
        [("assign", 0, 40), ("hex", 8, 40)], [], [("assign", 300_001, 300_016)],
    ]


def test_masking_keeps_the_rest(texts):
    rows = [None, "plain", f"é a token={HEX * 2} b AKIA1234567890AB", "passwd=12345678"]
    assert [r[0] for r in texts(rows).select(secrets.masked_text(F.col("text"))).collect()] == [
        None, "plain", "é a [SECRET] b [SECRET]", "[SECRET]"]


def test_network_finds_what_it_has_learned(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randrange(4, 12)))
    made = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24))
    rows = []
    for k in range(600):
        text = " ".join(word() for _ in range(5))
        secret = k % 2 == 0
        value = made() if secret else f"{word()}-{word()}-{word()}-2024"
        rows.append((bytearray(secrets.view(f"{text} {value} {text}", len(text) + 1, len(text) + 1 + len(value))), int(secret)))
    network = secrets.train(spark.createDataFrame(rows, "view binary, label int"))
    docs = spark.createDataFrame([(f"{word()} {made()} {word()}", f"{word()} {word()}-{word()}-{word()}-2025") for _ in range(50)], "yes string, no string")
    hits = docs.select(*[F.sum(F.size(secrets.secret_spans(F.col(c), network))) for c in ("yes", "no")]).first()
    assert hits[0] >= 45 and hits[1] <= 2
    assert secrets.train(spark.createDataFrame(rows[:5], "view binary, label int")) is None
    path = lambda: "/".join(word() for _ in range(12))
    long = spark.createDataFrame([(f"{word()} {path()}/{made()} {word()}",) for _ in range(50)], "text string")
    assert long.select(F.sum(F.size(secrets.secret_spans(F.col("text"), network)))).first()[0] >= 40


def test_labels_teach_bare_keys(spark):
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = lambda n: [("".join(rng.choices("aeinorstlm", k=rng.randrange(3, 10)))) for _ in range(n)]
    key = lambda: "".join(rng.choices(rng.choice([letters, HEX]), k=36))
    rows = [(" ".join([*words(9), f'token = "{key()}"' if k % 2 else f"ghp_{key()}", *words(9)]),) for k in range(1200)]
    network = secrets.train(secrets.labelled_findings(spark.createDataFrame(rows, "text string")))
    unseen = [(f"{' '.join(words(5))} ghp_{key()} {' '.join(words(5))}", f"{' '.join(words(5))} {'/'.join(words(4))}/2024/05 4350{rng.randrange(10**12):012}")
              for _ in range(100)]
    hits = spark.createDataFrame(unseen, "yes string, no string").select(
        *[F.sum(F.size(secrets.secret_spans(F.col(c), network))) for c in ("yes", "no")]).first()
    assert hits[0] >= 85 and hits[1] <= 4


def test_forms_of_keys_not_learned_are_found(spark):
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("aeinorstlmdu", k=rng.randrange(3, 10))) for _ in range(n)]
    hidden = tuple(form for form in secrets.KEY_FORMS if form[0] in ("ghp_", "glpat-", "sk_live_", "npm_", "xoxb-"))
    known = tuple(form for form in secrets.KEY_FORMS if form not in hidden)
    rows = [(" ".join([*words(20), *([f"token = {rng.randbytes(16).hex()}"] if k % 9 == 0 else []), *words(20)]),) for k in range(2500)]
    network = secrets.train(secrets.labelled_findings(spark.createDataFrame(rows, "text string"), known))
    around = lambda run: " ".join([*words(5), run, *words(5)])
    docs = [(form[0], around(secrets.made_key(rng, (form,)))) for form in hidden for _ in range(100)]
    docs += [("number", around(str(rng.randrange(10**15, 10**16)))) for _ in range(300)]
    docs += [("path", around("/".join([*words(4), "2031", "07"]))) for _ in range(300)]
    found = spark.createDataFrame(docs, "form string, text string").groupBy("form").agg(
        F.avg((F.size(secrets.secret_spans(F.col("text"), network)) > 0).cast("int")).alias("share"))
    shares = {r.form: r.share for r in found.collect()}
    assert shares.pop("number") == 0 and shares.pop("path") <= 0.02
    assert min(shares.values()) >= 0.9, shares


def test_masking_takes_linear_time(texts):
    keys = " ".join(f"token={k:08}" for k in range(40_000))
    assert texts([keys]).select(secrets.masked_text(F.col("text"))).first()[0] == " ".join(["[SECRET]"] * 40_000)


def test_threshold_keeps_the_recall_of_all_findings(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(3000):  # half of the true ones look just like the harmless ones, so their scores are low
        low = rng.random() < 0.5
        value = "".join(rng.choices("abcdefgh" if low else "STUVWXYZ", k=20))
        rows.append((bytearray(secrets.view(value, 0, 20)), 1))
    rows += [(bytearray(secrets.view("".join(rng.choices("abcdefgh", k=20)), 0, 20)), 0) for _ in range(6000)]
    findings = spark.createDataFrame(rows, "view binary, label int")
    network = secrets.train(findings, max_findings=2000)
    held = [bytes(r.view) for r in findings.where("label = 1 and xxhash64(view) % 5 = 0").collect()]
    assert network.threshold < 0.5
    assert 0.95 <= (network.scores(held) >= network.threshold).mean() < 0.97
