import json

from ferrule.plans import json_requests


def read(spark, *bodies):
    rows = [(i, body if isinstance(body, str) else json.dumps(body)) for i, body in enumerate(bodies)]
    return [tuple(r)[1:] for r in json_requests.read_requests(spark.createDataFrame(rows, "request_id long, body string")).orderBy("request_id").collect()]


def test_either_name_gives_the_same_request(spark):
    values = {"valve_type": "ball", "size": 2, "material": " ", "pressure_class": "150", "end_connection": "NPT"}
    first, second = ({json_requests.FACET_NAMES[facet][i]: value for facet, value in values.items()} for i in range(2))
    expected = ("ball", "2", " ", "150", "NPT", None, True)
    assert read(spark, first, second, {**second, **dict.fromkeys(first, "")}, {**first, **dict.fromkeys(second.keys() - first.keys(), "other")}) == [expected] * 4


def test_switch_and_odd_bodies(spark):
    bodies = [{"makeMaterialOptional": False, "maxResults": 5}, {"makeMaterialOptional": None, "VALVETYPE": "x"}, {"size": ["2"], "maxResults": "many"}, "[]", "{broken", "7"]
    none = (None,) * 5
    assert read(spark, *bodies) == [(*none, 5, False), (*none, None, True), (*none, None, True)]
