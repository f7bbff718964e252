-- Users of groups 1 and 2 (test week) hashed into 50 buckets by XXH64 of user_id; pooled CTR per bucket.
WITH units AS (
    SELECT exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (1, 2)
    GROUP BY 1, 2
), keyed AS (
    -- user_id's 8 bytes as an unsigned 64-bit integer.
    SELECT *, CAST((CAST(user_id AS HUGEINT) + 18446744073709551616) % 18446744073709551616 AS UHUGEINT) AS x FROM units
), xxh AS (
    -- XXH64 with seed 0 of an 8-byte input, arithmetic modulo 2^64. The primes of the
    -- published algorithm: P1 = 11400714785074694791, P2 = 14029467366897019727,
    -- P3 = 1609587929392839161, P4 = 9650029242287828579, P5 = 2870177450012600261.
    SELECT *, (((((x * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT) << 31) % 18446744073709551616::UHUGEINT
               | (((x * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT) >> 33))
              * 11400714785074694791::UHUGEINT) % 18446744073709551616::UHUGEINT AS k1
    FROM keyed
), h1 AS (
    SELECT *, xor(2870177450012600261::UHUGEINT + 8, k1) AS h FROM xxh  -- P5 + input length
), h2 AS (
    SELECT * REPLACE (((((h << 27) % 18446744073709551616::UHUGEINT | (h >> 37)) * 11400714785074694791::UHUGEINT)
                        % 18446744073709551616::UHUGEINT + 9650029242287828579::UHUGEINT) % 18446744073709551616::UHUGEINT AS h)
    FROM h1
), h3 AS (
    SELECT * REPLACE ((xor(h, h >> 33) * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT AS h) FROM h2
), h4 AS (
    SELECT * REPLACE ((xor(h, h >> 29) * 1609587929392839161::UHUGEINT) % 18446744073709551616::UHUGEINT AS h) FROM h3
), hashed AS (
    SELECT *, CAST(xor(h, h >> 32) % 50 AS INTEGER) AS bucket FROM h4
), buckets AS (
    SELECT exp_group, bucket, count(*) AS users, sum(likes) AS likes, sum(views) AS views,
           CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS bucket_ctr
    FROM hashed GROUP BY exp_group, bucket
)
SELECT exp_group, bucket, users, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views, bucket_ctr FROM buckets
