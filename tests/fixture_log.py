"""A hand-written 15-line log with services, tokens, endpoints and prices.

All rows are made up for the tests; addresses are documentation ranges.
"""

import datetime as dt

SERVICES = [
    (0, "UNKNOWN", r"^/services/"),
    (1, "tagger", r"^/services/tagger/api"),
    (2, "search", r"^/services/search/api.*[^(auth)]$"),
    (3, "grade", r"^/services/grade"),
    (4, "grade-foreign", r"^/services/grade-foreign"),
    (5, "mt-cs-uk", r"^/translation/api(?=.*\bsrc=cs\b)(?=.*\btgt=uk\b)"),
    (6, "mt-other", r"^/translation/api"),
]

D = dt.datetime
TOKENS = [(1, 1, "a", "tokA", D(2024, 1, 1), None), (2, 2, "b", "tokB", D(2024, 1, 1), D(2024, 2, 2))]

ENDPOINTS = [
    (1, 1, "e1", "192.0.2.1", True, True, D(2024, 1, 1)),
    (2, 1, "e2", "192.0.2.2", True, True, D(2024, 2, 2)),
    (3, 2, "e3", "192.0.2.1", False, True, D(2024, 2, 1)),
    (4, 2, "e4", "192.0.2.3", True, False, D(2024, 1, 1)),
]

PRICING = [
    (1, 1, None, 1000, "2.5000", D(2024, 1, 1), D(2024, 2, 1)),
    (2, 1, None, 1000, "3.0000", D(2024, 2, 1), None),
    (3, 1, 1, 1000, "1.0000", D(2024, 1, 15), None),
    (4, 1, None, 1000, "9.0000", D(2024, 3, 1), D(2024, 4, 1)),
    (5, 3, None, 0, "1.0000", D(2024, 2, 1), D(2024, 1, 1)),
]

_T = '"-" "curl/8" 0.1 0.1 .'
LINES = [
    f'192.0.2.1 - - [31/Jan/2024:23:10:00 +0100] "POST /services/tagger/api/tag HTTP/1.1" 200 100 {_T} billing:infclen=10 billing:token=-',
    f'192.0.2.1 - - [31/Jan/2024:23:59:59 +0100] "POST /services/tagger/api/tag HTTP/1.1" 200 200 {_T} billing:infclen=20 billing:token=tokA',
    f'192.0.2.2 - - [01/Feb/2024:00:00:00 +0100] "GET /translation/api?tgt=uk&src=cs HTTP/1.1" 200 300 {_T} billing:token=tokB billing:infclen=30',
    f'192.0.2.2 - - [01/Feb/2024:00:30:00 +0100] "GET /translation/api?src=en&tgt=cs HTTP/1.1" 204 - {_T} billing:infclen=- billing:token=nope',
    f'192.0.2.1 - - [01/Feb/2024:01:00:00 +0100] "GET /services/grade-foreign/run HTTP/1.1" 200 50 {_T} billing:infclen=5',
    f'192.0.2.3 - - [01/Feb/2024:02:00:00 +0100] "GET /services/search/api/data HTTP/1.1" 200 60 {_T} billing:infclen=6',
    f'192.0.2.3 - - [01/Feb/2024:02:05:00 +0100] "GET /services/tagger/app.js HTTP/1.1" 200 999 {_T} billing:infclen=-',
    f'192.0.2.3 - - [01/Feb/2024:02:06:00 +0100] "GET /services/tagger/app.js?v=1 HTTP/1.1" 200 70 {_T} billing:infclen=-',
    f'192.0.2.1 - - [01/Feb/2024:03:00:00 +0100] "GET /services/tagger/api/tag HTTP/1.1" 404 999 {_T} billing:infclen=99',
    f'192.0.2.1 - - [01/Feb/2024:03:01:00 +0100] "GET /about HTTP/1.1" 200 999 {_T} billing:infclen=99',
    f'message repeated 3 times: [ 192.0.2.1 - - [01/Feb/2024:04:00:00 +0100] "POST /services/tagger/api/tag HTTP/1.1" 200 80 {_T} billing:infclen=8]',
    f'192.0.2.2 - - [03/Feb/2024:09:00:00 +0100] "POST /services/tagger/api/tag HTTP/1.1" 200 90 {_T} billing:infclen=9 billing:token=tokB',
    f'192.0.2.3 - - [03/Feb/2024:09:30:00 +0100] "POST /services/tagger/api/tag HTTP/1.1" 200 40 {_T}',
    f'2001:db8::1 - - [03/Feb/2024:10:00:00 -0500] "POST /services/tagger/api/tag HTTP/1.1" 200 30 {_T} billing:infclen=3',
    "not a log line",
]


def frames(spark):
    from decimal import Decimal
    log = spark.createDataFrame([("fixture.log", i + 1, line) for i, line in enumerate(LINES)],
                                "file_name string, line_number bigint, line string")
    services = spark.createDataFrame([(i, n, p, None, 0, None) for i, n, p in SERVICES],
                                     "service_id bigint, name string, prefix string, description string, color int, create_time timestamp_ntz")
    tokens = spark.createDataFrame([t + (None,) for t in TOKENS],
                                   "token_id bigint, user_id bigint, name string, token string, start_date timestamp_ntz, end_date timestamp_ntz, create_time timestamp_ntz")
    endpoints = spark.createDataFrame([e + (None,) for e in ENDPOINTS],
                                      "endpoint_id bigint, user_id bigint, name string, ip string, is_verified boolean, is_active boolean, start_date timestamp_ntz, create_time timestamp_ntz")
    pricing = spark.createDataFrame([p[:4] + (Decimal(p[4]),) + p[5:] for p in PRICING],
                                    "pricing_id bigint, service_id bigint, user_id bigint, unit int, price decimal(24,4), valid_from timestamp_ntz, valid_till timestamp_ntz")
    return log, services, tokens, endpoints, pricing
