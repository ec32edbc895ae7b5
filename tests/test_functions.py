"""Column expressions for sheet text and parameter values."""

from pyspark.sql import functions as F

from planwatch.functions.text import clean_text, form_encode, parse_flag, parse_list, split_comma_list
from planwatch.functions.values import has_value


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_text_trims_tabs_and_newlines_and_blanks_to_null(spark):
    assert one(spark, clean_text, " \t purchase \n") == "purchase"
    assert one(spark, clean_text, " \t\n ") is None
    assert one(spark, clean_text, None) is None
    assert one(spark, clean_text, "  Ünïcode  ") == "Ünïcode"


def test_parse_flag(spark):
    assert one(spark, parse_flag, " true ") is True
    assert one(spark, parse_flag, "FALSE") is False
    assert one(spark, parse_flag, "yes") is None
    assert one(spark, parse_flag, "") is None
    assert one(spark, parse_flag, None) is None


def test_parse_list_splits_commas_and_newlines_keeping_order_and_repeats(spark):
    assert one(spark, parse_list, "a, b\nc ,,\r\nb,") == ["a", "b", "c", "b"]
    assert one(spark, parse_list, None) == []
    assert one(spark, parse_list, "  ") == []


def test_split_comma_list(spark):
    assert one(spark, split_comma_list, " x , ,y,") == ["x", "y"]


def test_form_encode(spark):
    assert one(spark, form_encode, "a b&c/é*_.-") == "a+b%26c%2F%C3%A9*_.-"


def test_has_value_rules(spark):
    ddl = "v struct<string_value:string,int_value:bigint,float_value:double,double_value:double>"
    assert one(spark, has_value, (None, 0, None, None), ddl) is True
    assert one(spark, has_value, (" (not set) ", None, None, None), ddl) is False
    assert one(spark, has_value, ("  ", 5, None, None), ddl) is False
    assert one(spark, has_value, (None, None, None, 2.5), ddl) is False
    assert one(spark, has_value, (None, None, 0.0, None), ddl) is True
    assert one(spark, has_value, None, ddl) is False
