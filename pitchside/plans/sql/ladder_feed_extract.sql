WITH ev_doc AS (
    SELECT snapshot_id, captured_at,
           json_transform(payload, '{"result":[{"event":{"id":"VARCHAR","name":"VARCHAR","openDate":"VARCHAR"}}]}') AS d
    FROM feed_payloads WHERE venue = 'BX' AND kind = 'events' AND payload IS NOT NULL AND json_valid(payload)
),
ev AS (
    SELECT snapshot_id, captured_at, i AS pos, d.result[i + 1].event AS e
    FROM ev_doc, range(len(d.result)) r(i)
),
ev_kept AS (
    SELECT snapshot_id, pos, e.id AS event_id, e.name AS event_name FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_id, e.name ORDER BY pos DESC) AS rn
        FROM ev
        WHERE contains(e.name, ' v ') AND try_cast(e.openDate AS TIMESTAMPTZ) > captured_at
    ) WHERE rn = 1
),
mk_doc AS (
    SELECT snapshot_id,
           json_transform(payload, '{"result":[{"marketId":"VARCHAR","marketName":"VARCHAR","event":{"id":"VARCHAR"}}]}') AS d
    FROM feed_payloads WHERE venue = 'BX' AND kind = 'markets' AND payload IS NOT NULL AND json_valid(payload)
),
mk AS (
    SELECT snapshot_id, i AS mpos, d.result[i + 1] AS m
    FROM mk_doc, range(len(d.result)) r(i)
),
mk_kept AS (
    SELECT * FROM (
        SELECT mk.snapshot_id, m.marketId AS market_id, k.event_id, k.event_name, k.pos AS position,
               row_number() OVER (PARTITION BY mk.snapshot_id, k.event_id ORDER BY mpos DESC) AS rn
        FROM mk JOIN ev_kept k ON k.snapshot_id = mk.snapshot_id AND k.event_id = m.event.id
        WHERE m.marketName = 'Match Odds'
    ) WHERE rn = 1
),
bk_doc AS (
    SELECT snapshot_id,
           json_transform(payload, '{"result":[{"marketId":"VARCHAR","runners":[{"ex":{"availableToBack":[{"price":"DOUBLE"}],"availableToLay":[{"price":"DOUBLE"}]}}]}]}') AS d
    FROM feed_payloads WHERE venue = 'BX' AND kind = 'books' AND payload IS NOT NULL AND json_valid(payload)
),
bk AS (
    SELECT * FROM (
        SELECT snapshot_id, d.result[i + 1].marketId AS market_id, d.result[i + 1].runners AS runners,
               row_number() OVER (PARTITION BY snapshot_id, d.result[i + 1].marketId ORDER BY i) AS rn
        FROM bk_doc, range(len(d.result)) r(i)
    ) WHERE rn = 1
)
SELECT m.snapshot_id, CAST(m.position AS INTEGER) AS position, m.event_name,
       coalesce(b.runners[1].ex.availableToBack[1].price, 1.01) AS home_back,
       coalesce(b.runners[2].ex.availableToBack[1].price, 1.01) AS away_back,
       coalesce(b.runners[1].ex.availableToLay[1].price, 1000.0) AS home_lay,
       coalesce(b.runners[2].ex.availableToLay[1].price, 1000.0) AS away_lay
FROM mk_kept m JOIN bk b ON b.snapshot_id = m.snapshot_id AND b.market_id = m.market_id
