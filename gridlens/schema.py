"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# The seven measures of a reading, in the order meters write them.
MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)
SUB_METERS = ("sub_metering_1", "sub_metering_2", "sub_metering_3")

# Model inputs: the three features in vector order, then the label.
FEATURES = ("global_active_power", "global_reactive_power", "global_intensity")
LABEL = "voltage"
MODEL_COLUMNS = FEATURES + (LABEL,)

# A raw line is identified by the file it came from and its line number.
LINE_KEYS = ("file_id", "line_no")
# A reading is identified by its meter and wall-clock time.
READING_KEYS = ("meter_id", "ts")

# Raw reading records as the loader stores them: every field is text.
RAW_READINGS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("time_text", T.StringType()),
    ]
    + [T.StructField(m, T.StringType()) for m in MEASURES]
)

METER_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_lines", T.IntegerType()),
    ]
)

METERS = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("meter_code", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("phases", T.IntegerType()),
        T.StructField("nominal_voltage", T.DoubleType()),
        T.StructField("tariff", T.StringType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("installed_on", T.DateType()),
    ]
)

# Parsed readings: keys, wall-clock time and seven doubles.
READINGS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# Current readings: one row per meter and time, naming the winning line.
CURRENT_READINGS = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Header of the semicolon-separated text files meters deliver.
CSV_HEADER = (
    "Date",
    "Time",
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
)

# Names under which the three voltage models are reported, in report order.
MODEL_NAMES = ("LinearRegression", "RandomForestRegressor", "GBTRegressor")
# Prediction column of each model in a scored table.
PREDICTION_COLUMNS = {
    "LinearRegression": "predicted_voltage_lr",
    "RandomForestRegressor": "predicted_voltage_rf",
    "GBTRegressor": "predicted_voltage_gbt",
}
