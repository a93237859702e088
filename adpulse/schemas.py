"""Table layouts shared by sources, operators and jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of the bid log in their fixed positional order, with types.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"), ("ispname", "string"),
    ("networkmannerid", "int"), ("networkmannername", "string"), ("iseffective", "int"),
    ("isbilling", "int"), ("adspacetype", "int"), ("adspacetypename", "string"),
    ("devicetype", "int"), ("processnode", "int"), ("apptype", "int"), ("district", "string"),
    ("paymode", "int"), ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"), ("cnywinprice", "double"),
    ("imei", "string"), ("mac", "string"), ("idfa", "string"), ("openudid", "string"),
    ("androidid", "string"), ("rtbprovince", "string"), ("rtbcity", "string"),
    ("rtbdistrict", "string"), ("rtbstreet", "string"), ("storeurl", "string"),
    ("realip", "string"), ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in AD_LOG_FIELDS])

ODS_SESSION_SCHEMA = T.StructType([
    T.StructField("release_session", T.StringType()),
    T.StructField("release_status", T.StringType()),
    T.StructField("device_num", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("channels", T.StringType()),
    T.StructField("exts", T.StringType()),
    T.StructField("ct", T.LongType()),
    T.StructField("bdp_day", T.StringType()),
])

TAG_WEIGHT = T.StructType([T.StructField("tag", T.StringType()), T.StructField("weight", T.LongType())])

PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("tags", T.ArrayType(TAG_WEIGHT)),
])

AREA_CACHE_SCHEMA = T.StructType([
    T.StructField("geohash", T.StringType()),
    T.StructField("areas", T.ArrayType(T.StringType())),
])

GEO_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Subject-table layouts of the delivery warehouse, in table column order.
DW_CUSTOMER_COLUMNS = [
    "release_session", "release_status", "device_num", "device_type", "sources", "channels",
    "idcard", "age", "gender", "area_code", "longitude", "latitude", "matter_id",
    "model_code", "model_version", "aid", "ct", "bdp_day",
]
DW_EXPOSURE_COLUMNS = [
    "release_session", "release_status", "device_num", "device_type", "sources", "channels",
    "ct", "bdp_day",
]
DM_CUSTOMER_DETAIL_COLUMNS = [
    "release_session", "release_status", "device_num", "device_type", "sources", "channels",
    "idcard", "age", "age_range", "gender", "area_code", "ct", "bdp_day",
]
DM_CHANNEL_COLUMNS = ["sources", "channels", "device_type", "user_count", "total_count", "bdp_day"]
