WITH pd AS (SELECT dt, aguserid, count(*) AS bids FROM bid_log WHERE app = false AND aguserid IS NOT NULL AND aguserid <> '' GROUP BY dt, aguserid),
r AS (SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY bids DESC, aguserid) AS INTEGER) AS rank, aguserid, bids,
        bids / sum(bids) OVER (PARTITION BY dt) AS share FROM pd)
SELECT dt, rank, aguserid, bids, share FROM r WHERE rank <= 20
