"""Calling a language model from Spark tasks, and recording its replies as tables.

The model is any picklable callable ``prompt -> (http_status, reply_text)``;
it may raise. Calls run inside ``mapInPandas`` tasks, so they are spread
over the cluster and limited by the number of partitions given as
``concurrency``. Because a task may be retried and a lazy plan re-run, the
replies are meant to be written once as a table (the same shape as the
stored ``severity_replies`` and ``dimension_replies``) and every report read
from that table.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..functions.text import strip_white
from ..session import ship_package

Model = Callable[[str], tuple]

SEVERITY_REPLY_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("links", ArrayType(StringType())),
    StructField("texts", ArrayType(StringType())), StructField("reply", StringType()),
    StructField("replied_at", TimestampType())])

DIMENSION_CALL_SCHEMA = StructType([
    StructField("call_id", LongType()), StructField("request_id", LongType()), StructField("link", StringType()),
    StructField("text_sent", StringType()), StructField("attempt", IntegerType()),
    StructField("http_status", IntegerType()), StructField("reply", StringType()), StructField("error", StringType()),
    StructField("called_at", TimestampType())])

# The complaint comes first, then what each answer means, so that a model can weigh the
# whole text against five descriptions.
DIMENSION_PROMPT = (
    "<complaint>\n{text}\n</complaint>\n"
    "Which side of the service failed this customer most? Choose by these descriptions and reply with the name alone.\n"
    "- Tangibles: premises, equipment, packaging, goods or printed material were poor.\n"
    "- Reliability: what was promised was not done, or was done wrongly.\n"
    "- Responsiveness: help came late or not at all.\n"
    "- Assurance: staff lacked knowledge, courtesy or trustworthiness.\n"
    "- Empathy: nobody cared about this customer's own situation."
)


def chat_client(address: str, model: str, timeout_seconds: float = 120.0, max_tokens: int = 1024) -> Model:
    """A model that posts each prompt to a chat completions endpoint at ``address``.

    A call that takes longer than ``timeout_seconds`` raises, as does one that can't connect; a reply has at most
    ``max_tokens`` tokens. An error status comes back with the text that the endpoint sent.
    """
    def ask(prompt: str) -> tuple[int, str | None]:
        body = json.dumps({"model": model, "messages": [{"role": "user", "content": prompt}], "temperature": 0, "max_tokens": max_tokens})
        request = urllib.request.Request(address, body.encode(), {"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.status, json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")

    return ask


def ask_severity_batches(batches: DataFrame, model: Model, concurrency: int | None = None) -> DataFrame:
    """One model request per batch prompt, no retry; a failed call or non-200 status records a NULL reply."""
    ship_package(batches.sparkSession)

    def call(frames):
        for pdf in frames:
            replies = []
            for prompt in pdf["prompt"]:
                try:
                    status, reply = model(prompt)
                    replies.append(reply if status == 200 else None)
                except Exception:
                    replies.append(None)
            yield pd.DataFrame({"batch_id": pdf["batch_id"], "links": pdf["links"], "texts": pdf["texts"],
                                "reply": replies, "replied_at": pd.Timestamp.now(tz="UTC")})

    src = batches.select("batch_id", "links", "texts", "prompt")
    if concurrency:
        src = src.repartition(concurrency)
    return src.mapInPandas(call, SEVERITY_REPLY_SCHEMA)


def ask_dimension_per_row(requests: DataFrame, model: Model, concurrency: int | None = None,
                          max_chars: int | None = None, attempts: int = 3, pause_seconds: float = 3.0,
                          prompt: str = DIMENSION_PROMPT) -> DataFrame:
    """One request per row of ``(link, clean_text)``, recorded as one row per call.

    Whole texts are sent unless ``max_chars`` sets a limit. A blank text makes no call and
    records one call row with no status, reply or error. A call that raises
    is retried up to ``attempts`` times, ``pause_seconds`` apart; an HTTP
    error status is recorded as it is, without retry. Request ids come from
    a hash of link and text, so a re-run gives the same ids.
    """
    ship_package(requests.sparkSession)
    text = F.coalesce("clean_text", F.lit(""))
    rows = requests.select("link", (F.substring(text, 1, max_chars) if max_chars else text).alias("text_sent"),
                           strip_white(F.coalesce("clean_text", F.lit(""))).alias("_stripped"))
    rows = rows.withColumn("request_id", F.pmod(F.xxhash64("link", "text_sent"), F.lit(1 << 60)))

    def call(frames):
        for pdf in frames:
            out = []
            for link, text, stripped, req in zip(pdf["link"], pdf["text_sent"], pdf["_stripped"], pdf["request_id"]):
                req = int(req)
                if stripped == "":
                    out.append((req * 4 + 1, req, link, text, 1, None, None, None, pd.Timestamp.now(tz="UTC")))
                    continue
                for attempt in range(1, attempts + 1):
                    called = pd.Timestamp.now(tz="UTC")
                    try:
                        status, reply = model(prompt.format(text=text))
                        out.append((req * 4 + attempt, req, link, text, attempt, int(status), reply, None, called))
                        break
                    except Exception as exc:
                        out.append((req * 4 + attempt, req, link, text, attempt, None, None, type(exc).__name__, called))
                        if attempt < attempts:
                            time.sleep(pause_seconds)
            yield pd.DataFrame(out, columns=[f.name for f in DIMENSION_CALL_SCHEMA.fields])

    if concurrency:
        rows = rows.repartition(concurrency)
    return rows.mapInPandas(call, DIMENSION_CALL_SCHEMA)
