"""Labelling by calling a model, with a deterministic stub model standing in for the real endpoint."""

import datetime as dt
import io
import json
import re
import sys
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import functions as F

from plaintive.functions.keywords import RuleSet, load_rule_set
from plaintive.operators.model_calls import chat_client
from plaintive.plans.labelling import ask_model, label_with_model, replay_answers

from .test_rules_and_labels import RULES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABELS = ("yuksek", "orta", "dusuk")


def stub_model(prompt):
    """Made-up model: severity by text length, dimension by keywords, failures on request."""
    if "<complaint>" in prompt:
        text = prompt.split("<complaint>\n", 1)[1].split("\n</complaint>")[0]
        if "busy" in text:
            return 503, '{"error":"busy"}'
        if "flaky" in text:
            raise TimeoutError("slow")
        return 200, "Cevap: Empathy" if "kaba" in text else "FIZIKSEL."
    rows = re.findall(r"\n(\d+): (.*)", prompt)
    return 200, "Sonuç: " + json.dumps({i: LABELS[len(t) % 3] for i, t in rows}) + " bitti"


def test_label_with_model(spark, tmp_path):
    rules = spark.createDataFrame(RULES, "rule_id int, rule_set string, priority int, label string, keyword string")
    # Made-up complaint texts.
    texts = ["mahkeme kapısı", "bilgi almak istiyorum", "personel kaba", "paket geç", "busy hat", "flaky servis", "  "]
    texts += [f"sıradan şikayet {i}" for i in range(60)]
    cleaned = spark.createDataFrame([(f"https://h/b{i % 3}/c-{i}", f"b{i % 3}", t) for i, t in enumerate(texts)],
                                    "link string, brand string, clean_text string")
    out = label_with_model(cleaned, load_rule_set(rules, "severity_high"), load_rule_set(rules, "severity_low"),
                           load_rule_set(rules, "dimension"), stub_model, str(tmp_path / "sev"), str(tmp_path / "dim"),
                           concurrency=2)
    got = {r.clean_text: (r.severity, r.servqual_dimension) for r in out.collect()}
    assert len(got) == len(texts)
    assert got["mahkeme kapısı"][0] == "yuksek" and got["bilgi almak istiyorum"][0] == "dusuk"
    assert got["paket geç"] == (LABELS[len("paket geç") % 3], "Tangibles")
    assert got["personel kaba"][1] == "Responsiveness"
    assert got["busy hat"][1] == "API_Hata_Kodu_503"
    assert got["flaky servis"][1] == "Baglanti_Hatasi_TimeoutError"
    assert got["  "][1] == "Unclassified"
    calls = spark.read.parquet(str(tmp_path / "dim"))
    per_text = {r.text_sent: r.n for r in calls.groupBy("text_sent").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_text["flaky servis"] == 3 and per_text["busy hat"] == 1 and per_text["  "] == 1
    batches = spark.read.parquet(str(tmp_path / "sev"))
    asked = sum(len(r.links) for r in batches.collect())
    assert asked == len(texts) - 2
    now = dt.datetime.now(dt.timezone.utc).timestamp()
    stamps = [r.replied_at for r in batches.collect()] + [r.called_at for r in calls.collect()]
    assert all(abs(t.timestamp() - now) < 900 for t in stamps)


def test_every_complaint_is_labelled_by_a_model(spark):
    # Made-up complaints; the model answers by what stands in the prompt.
    rows = [("l1", "acme", "para yok", "llm"), ("l2", "acme", "avukat", "yuksek"), (None, None, "kargo", "llm"), ("l4", "x", "", "llm")]
    triage = spark.createDataFrame(rows, "link string, brand string, clean_text string, rule_decision string")

    def model(prompt):
        if prompt.startswith("<complaint>"):
            return (200, "Empathy") if "para" in prompt else (503, "busy")
        lines = dict(line.split(": ", 1) for line in prompt.splitlines() if line[:1].isdigit() and ": " in line)
        return 200, json.dumps({k: "dusuk" for k, text in lines.items() if text == "para yok"})

    dims = RuleSet("dimension", ((1, "Empathy", "empathy"),))
    got = {r.clean_text: tuple(r)[3:] for r in ask_model(triage, model, dims).collect()}
    assert got == {"para yok": ("dusuk", "model", "Empathy", 2), "avukat": ("yuksek", "rule", "API_Hata_Kodu_503", 1),
                   "kargo": ("orta", "fallback", "API_Hata_Kodu_503", 2), "": ("orta", "fallback", "Unclassified", 1)}


def test_stored_answers_play_the_model(spark):
    rows = [("l1", "acme", "para yok", "llm"), ("l2", "acme", "avukat", "yuksek"), (None, None, "kargo", "llm"), ("l4", "x", " ", "llm")]
    triage = spark.createDataFrame(rows, "link string, brand string, clean_text string, rule_decision string")
    answers = [(5, "severity", "l1", 200, '{"0": "yuksek"}', None), (6, "severity", "l1", 200, '{"0": "dusuk"}', None),
               (1, "dimension", "l1", None, None, "Timeout"), (2, "dimension", "l1", 200, "empathy!", None), (3, "dimension", "l1", 500, None, None),
               (7, "dimension", "l2", None, None, "Timeout"), (8, "severity", "l4", 503, '{"0": "dusuk"}', None)]
    stored = spark.createDataFrame(answers, "answer_id bigint, task string, link string, http_status int, reply string, error string")
    got = {r.clean_text: tuple(r)[3:] for r in replay_answers(triage, stored, RuleSet("dimension", ((1, "Empathy", "empathy"),))).collect()}
    assert got == {"para yok": ("yuksek", "model", "Empathy", 3), "avukat": ("yuksek", "rule", "Baglanti_Hatasi_ReadTimeout", 3),
                   "kargo": ("orta", "fallback", "Baglanti_Hatasi_ReadTimeout", 4), " ": ("orta", "fallback", "Unclassified", 1)}


def test_chat_client_sends_the_prompt_and_returns_status_and_text(monkeypatch):
    sent = []

    class Response(io.BytesIO):
        status = 200

    def answer(request, timeout):
        sent.append((request.full_url, json.loads(request.data), timeout))
        if len(sent) == 2:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, io.BytesIO(b"try later"))
        return Response(json.dumps({"choices": [{"message": {"content": "tamam"}}]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    ask = chat_client("http://model.example/v1/chat/completions", "small", timeout_seconds=7, max_tokens=9)
    assert ask("soru") == (200, "tamam") and ask("soru") == (503, "try later")
    url, body, timeout = sent[0]
    assert (url, timeout, body["max_tokens"]) == ("http://model.example/v1/chat/completions", 7, 9)
    assert body["messages"] == [{"role": "user", "content": "soru"}]
