"""Record types of the raw tables, the parsed logs and the output tables."""

from pyspark.sql import types as T

APP_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AFTER_IMAGE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

CHANGE_ENTRIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("exec_time", T.TimestampType()),
    T.StructField("database", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([T.StructField("after", AFTER_IMAGE)]))),
])

PROVINCES = T.StructType([
    T.StructField("province_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("iso_code", T.StringType()),
])


# Fields the jobs read from a log body.  ``mid`` stays a variant so that a
# device id sent as a JSON number or object can be told apart from text;
# ``ts`` stays a variant so that a present key (even a JSON null) is seen.
# Other fields are read as text: JSON numbers keep their decimal digits.
LOG_BODY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("mid", T.VariantType()),
    T.StructField("uid", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("appid", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("ch", T.StringType()),
    T.StructField("vs", T.StringType()),
    T.StructField("evid", T.StringType()),
    T.StructField("pgid", T.StringType()),
    T.StructField("npgid", T.StringType()),
    T.StructField("itemid", T.StringType()),
    T.StructField("ts", T.VariantType()),
])

# A routed message as published to a topic or archived as a JSON line.
ROUTED_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

DAU_COLUMNS = ["mid", "uid", "appid", "area", "os", "ch", "log_type", "vs",
               "log_date", "log_hour", "ts"]

# The 18 source fields of an order, in table order.
ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]

ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour", "is_first_order"]

# An order message parsed with an explicit schema: every field is text except
# the amount, which is read as a decimal straight from its quoted text.
ORDER_MESSAGE = T.StructType([
    T.StructField(f, T.DecimalType(18, 2) if f == "total_amount" else T.StringType())
    for f in ORDER_FIELDS
])

DETAIL_FIELDS = ["id", "order_id", "sku_id", "sku_name", "sku_tm_id", "sku_price",
                 "sku_num", "create_time"]

USER_FIELDS = ["id", "login_name", "user_gender", "user_age", "user_level",
               "create_time", "operate_time"]

ORDER_LINE_COLUMNS = ["order_detail_id", "order_id", "sku_id", "sku_name", "sku_tm_id",
                      "sku_price", "sku_num", "user_id", "province_id", "create_date",
                      "create_hour"]

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
                "user_age", "user_level", "sku_price", "sku_name", "sku_tm_id", "dt",
                "sku_num", "province_id"]

ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]
