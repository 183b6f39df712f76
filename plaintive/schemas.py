"""Wire and stage schemas, label domains and fixed values of the data model."""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Keys of a complaint message on the topic, in wire order: title, body, link,
# collection time. The Turkish names keep existing topics and archives readable.
WIRE_KEYS = ("baslik", "metin", "link", "timestamp")
# Stored column names for the same four fields.
RECORD_COLUMNS = ("title", "body", "link", "collected_at")

WIRE_SCHEMA = StructType([StructField(k, StringType(), True) for k in WIRE_KEYS])

# A message as a topic source hands it over.
MESSAGE_SCHEMA = StructType([
    StructField("topic_partition", IntegerType(), True),
    StructField("msg_offset", LongType(), True),
    StructField("broker_ts", TimestampType(), True),
    StructField("value", BinaryType(), True),
])

LABELED_COLUMNS = ("brand", "servqual_dimension", "severity", "link", "clean_text")

# Body texts the crawler stores when a complaint page has no text
# ("text not found") or could not be fetched ("connection error").
NOT_FOUND_BODY = "Metin bulunamadı"
CONNECTION_ERROR_BODY = "Bağlantı Hatası"
SENTINEL_BODIES = (NOT_FOUND_BODY, CONNECTION_ERROR_BODY)

# Severity labels: high, medium, low.
SEVERITY_LABELS = ("yuksek", "orta", "dusuk")
SEVERITY_FALLBACK = "orta"
RULE_UNDECIDED = "llm"

# The five SERVQUAL dimensions (Parasuraman, Zeithaml and Berry, 1988).
CORE_DIMENSIONS = ("Reliability", "Responsiveness", "Assurance", "Empathy", "Tangibles")
UNCLASSIFIED = "Unclassified"
# Prefixes of failure values stored in the dimension column: HTTP error,
# connection error (exception class) and unparsed reply.
API_ERROR_PREFIX = "API_Hata_Kodu_"
CONNECTION_ERROR_PREFIX = "Baglanti_Hatasi_"
UNPARSED_PREFIX = "Anlasilmayan_Cevap_"

# Sector given to brands that no keyword rule matches ("other / undetermined").
FALLBACK_SECTOR = "Diğer / Sektör Belirlenemedi"

# Root of the complaint site; listing cards carry site-relative links.
SITE_ROOT = "https://www.sikayetler.example"

