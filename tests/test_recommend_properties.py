"""Every request has exactly one outcome; responses agree with the flat ranking; catalog edge cases."""

from table_helpers import ODD, SMALL
from roomcast.plans import recommend


def test_each_request_has_one_outcome(spark):
    for data_dir in (SMALL, ODD):
        validated = recommend.request_validation(spark, data_dir)
        valid = {r.request_key for r in validated.where("valid").collect()}
        rejected = {r.request_key for r in validated.where("NOT valid").collect()}
        served = {r.request_key for r in recommend.recommend_responses(spark, data_dir).collect()}
        unserved = {r.request_key for r in recommend.unserviceable_requests(spark, data_dir).collect()}
        assert not (valid & rejected) and not (served & unserved)
        assert served | unserved == valid


def test_responses_match_flat_rows(spark):
    flat = {}
    for r in recommend.recommend_rooms(spark, SMALL).collect():
        flat.setdefault(r.request_key, []).append((r.rank, r.room_id, r.fit_score))
    for r in recommend.recommend_responses(spark, SMALL).collect():
        nested = [(e.rank, e.room.id, e.room.fit_score) for e in r.recommendations]
        assert nested == sorted(flat[r.request_key])
        assert r.request_id.startswith("req-") and len(r.request_id) == 12
