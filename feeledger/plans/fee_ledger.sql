-- The fee ledger computed in plain SQL (DuckDB dialect) over the input tables, used to
-- check the Spark job. Prices wider than 128 bits are outside what this SQL can decode.
WITH topic_raw AS (
    SELECT 1 AS src, kafka_ts AS kts, topic_partition AS part, topic_offset AS off, value,
           (value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
            AND json_type(value, '$.type') = 'VARCHAR'
            AND json_type(value, '$.data') = 'OBJECT'
            AND (coalesce(json_type(value, '$.timestamp'), 'NULL') = 'NULL'
                 OR json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                 OR (json_type(value, '$.timestamp') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]+'))
                )) AS env_ok
    FROM feed_messages
),
topic_ev AS (
    SELECT src, kts, part, off,
           lower(json_extract_string(value, '$.type')) AS etype,
           json_extract_string(value, '$.data.collector') AS f_collector,
           json_extract_string(value, '$.data.profileId') AS f_profileId,
           json_extract_string(value, '$.data.pubId') AS f_pubId,
           json_extract_string(value, '$.data.rootProfileId') AS f_rootProfileId,
           json_extract_string(value, '$.data.rootPubId') AS f_rootPubId,
           json_extract_string(value, '$.data.timestamp') AS f_timestamp,
           json_extract_string(value, '$.data.transactionHash') AS f_hash,
           json_extract_string(value, '$.data.transactionIndex') AS f_txIndex,
           json_extract_string(value, '$.data.blockNumber') AS f_block,
           json_extract_string(value, '$.data.logIndex') AS f_logIndex,
           json_extract_string(value, '$.data.referral') AS f_referral,
           json_extract_string(value, '$.data.type') AS f_type,
           json_extract_string(value, '$.data.collectModule') AS f_module,
           json_extract_string(value, '$.data.collectModuleReturnData') AS f_payload,
           json_extract_string(value, '$.data.currency') AS f_currency,
           json_extract_string(value, '$.data.decimals') AS f_decimals,
           json_extract_string(value, '$.data.newTreasury') AS f_treasury,
           json_extract_string(value, '$.data.newTreasuryFee') AS f_fee
    FROM topic_raw WHERE env_ok
),
snap_ev AS (
    SELECT 0 AS src, NULL::TIMESTAMPTZ AS kts, 0 AS part, row_number() OVER () AS off,
           'polygon_lens_currency' AS etype, NULL AS f_collector, NULL AS f_profileId,
           NULL AS f_pubId, NULL AS f_rootProfileId, NULL AS f_rootPubId,
           timestamp::VARCHAR AS f_timestamp, transactionHash AS f_hash, NULL AS f_txIndex,
           NULL AS f_block, logIndex::VARCHAR AS f_logIndex, NULL AS f_referral,
           NULL AS f_type, NULL AS f_module, NULL AS f_payload, currency AS f_currency,
           decimals::VARCHAR AS f_decimals, NULL AS f_treasury, NULL AS f_fee
    FROM currency_snapshot
    UNION ALL
    SELECT 0, NULL::TIMESTAMPTZ, 1, row_number() OVER (), 'polygon_lens_treasury', NULL, NULL,
           NULL, NULL, NULL, timestamp::VARCHAR, transactionHash, transactionIndex::VARCHAR,
           blockNumber::VARCHAR, logIndex::VARCHAR, NULL, NULL, NULL, NULL, NULL, NULL,
           newTreasury, NULL
    FROM treasury_snapshot
    UNION ALL
    SELECT 0, NULL::TIMESTAMPTZ, 2, row_number() OVER (), 'polygon_lens_treasury_fee', NULL,
           NULL, NULL, NULL, NULL, timestamp::VARCHAR, transactionHash,
           transactionIndex::VARCHAR, blockNumber::VARCHAR, logIndex::VARCHAR, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL, newTreasuryFee::VARCHAR
    FROM treasury_fee_snapshot
    UNION ALL
    SELECT 0, NULL::TIMESTAMPTZ, 3, row_number() OVER (), 'polygon_lens_publication', NULL,
           profileId::VARCHAR, pubId::VARCHAR, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, type, collectModule, collectModuleReturnData, NULL, NULL, NULL, NULL
    FROM publication_snapshot
    WHERE collectModule IN ('0x1292e6df9a4697daafddbd61d5a7545a634af33d',
                            '0xef13efa565fb29cd55ecf3de2beb6c69bd988212',
                            '0xbf4e6c28d7f37c867ce62cf6ccb9efa4c7676f7f',
                            '0x7b94f57652cc1e5631532904a4a038435694636b')
),
ev AS (
    SELECT * FROM snap_ev UNION ALL SELECT * FROM topic_ev
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f_profileId, '-?[0-9]+') THEN TRY_CAST(f_profileId AS INTEGER) END AS i_profileId,
        CASE WHEN regexp_full_match(f_pubId, '-?[0-9]+') THEN TRY_CAST(f_pubId AS INTEGER) END AS i_pubId,
        CASE WHEN regexp_full_match(f_rootProfileId, '-?[0-9]+') THEN TRY_CAST(f_rootProfileId AS INTEGER) END AS i_rootProfileId,
        CASE WHEN regexp_full_match(f_rootPubId, '-?[0-9]+') THEN TRY_CAST(f_rootPubId AS INTEGER) END AS i_rootPubId,
        CASE WHEN regexp_full_match(f_timestamp, '-?[0-9]+') THEN TRY_CAST(f_timestamp AS BIGINT) END AS i_timestamp,
        CASE WHEN regexp_full_match(f_txIndex, '-?[0-9]+') THEN TRY_CAST(f_txIndex AS INTEGER) END AS i_txIndex,
        CASE WHEN regexp_full_match(f_block, '-?[0-9]+') THEN TRY_CAST(f_block AS BIGINT) END AS i_block,
        CASE WHEN regexp_full_match(f_logIndex, '-?[0-9]+') THEN TRY_CAST(f_logIndex AS INTEGER) END AS i_logIndex,
        CASE WHEN regexp_full_match(f_decimals, '-?[0-9]+') THEN TRY_CAST(f_decimals AS INTEGER) END AS i_decimals,
        CASE WHEN regexp_full_match(f_fee, '-?[0-9]+') THEN TRY_CAST(f_fee AS BIGINT) END AS i_fee,
        CASE f_module
            WHEN '0x1292e6df9a4697daafddbd61d5a7545a634af33d' THEN 1
            WHEN '0xef13efa565fb29cd55ecf3de2beb6c69bd988212' THEN 2
            WHEN '0xbf4e6c28d7f37c867ce62cf6ccb9efa4c7676f7f' THEN 3
            WHEN '0x7b94f57652cc1e5631532904a4a038435694636b' THEN 4 END AS fee_type,
        regexp_replace(lower(f_payload), '\s', '', 'g') AS payload
    FROM ev
),
words AS (
    SELECT *,
        CASE WHEN fee_type IN (2, 4) THEN 1 ELSE 0 END AS w0,
        CASE fee_type WHEN 1 THEN 5 WHEN 2 THEN 6 WHEN 3 THEN 6 WHEN 4 THEN 7 END AS n_words
    FROM typed
),
decoded AS (
    SELECT *,
        substr(payload, 3 + 64 * w0, 64) AS amount_word,
        '0x' || substr(payload, 3 + 64 * (w0 + 1) + 24, 40) AS p_currency,
        '0x' || substr(payload, 3 + 64 * (w0 + 2) + 24, 40) AS p_recipient,
        ltrim(substr(payload, 3 + 64 * (w0 + 3), 64), '0') AS referral_digits
    FROM words
),
checked AS (
    SELECT *,
        CASE etype
            WHEN 'polygon_lens_collect' THEN
                i_profileId IS NOT NULL AND i_pubId IS NOT NULL AND i_rootProfileId IS NOT NULL
                AND i_rootPubId IS NOT NULL AND i_timestamp IS NOT NULL AND f_hash IS NOT NULL
                AND i_txIndex IS NOT NULL AND i_block IS NOT NULL AND i_logIndex IS NOT NULL
            WHEN 'polygon_lens_publication' THEN
                fee_type IS NOT NULL AND i_profileId IS NOT NULL AND i_pubId IS NOT NULL
                AND f_type IS NOT NULL AND f_payload IS NOT NULL
                AND regexp_full_match(payload, '0x[0-9a-f]*')
                AND length(payload) = 2 + 64 * n_words
                AND (length(referral_digits) < 16
                     OR (length(referral_digits) = 16 AND substr(referral_digits, 1, 1) < '8'))
            WHEN 'polygon_lens_currency' THEN
                f_currency IS NOT NULL AND i_decimals IS NOT NULL AND f_hash IS NOT NULL
                AND i_logIndex IS NOT NULL AND i_timestamp IS NOT NULL
            WHEN 'polygon_lens_treasury' THEN
                i_block IS NOT NULL AND i_txIndex IS NOT NULL AND f_treasury IS NOT NULL
                AND f_hash IS NOT NULL AND i_logIndex IS NOT NULL AND i_timestamp IS NOT NULL
            WHEN 'polygon_lens_treasury_fee' THEN
                i_block IS NOT NULL AND i_txIndex IS NOT NULL AND i_fee IS NOT NULL
                AND f_hash IS NOT NULL AND i_logIndex IS NOT NULL AND i_timestamp IS NOT NULL
            ELSE false
        END AS good
    FROM decoded
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY etype,
                CASE WHEN etype = 'polygon_lens_publication' THEN i_profileId END,
                CASE WHEN etype = 'polygon_lens_publication' THEN i_pubId END,
                CASE WHEN etype <> 'polygon_lens_publication' THEN f_hash END,
                CASE WHEN etype <> 'polygon_lens_publication' THEN i_logIndex END
            ORDER BY src, kts, part, off) AS rn
        FROM checked WHERE good
    ) WHERE rn = 1
),
collects AS (
    SELECT f_collector AS collector, i_profileId AS pro_id, i_pubId AS pub_id,
           i_rootProfileId AS root_pro_id, i_rootPubId AS root_pub_id,
           CASE WHEN i_profileId = i_rootProfileId AND i_pubId = i_rootPubId THEN 0 ELSE 1 END
               AS recipient_type,
           i_block AS blk_num, f_hash AS hash, i_logIndex AS log_idx, i_txIndex AS idx,
           f_referral AS referral, i_timestamp AS timestamp
    FROM firsts WHERE etype = 'polygon_lens_collect'
),
pubs AS (
    SELECT i_profileId AS profile_id, i_pubId AS pub_id, lower(f_type) AS pub_type, fee_type,
           TRY_CAST('0x' || amount_word AS UHUGEINT)::VARCHAR AS amount_raw,
           p_currency AS currency, p_recipient AS origin_addr,
           CASE WHEN referral_digits = '' THEN 0
                ELSE TRY_CAST('0x' || referral_digits AS UBIGINT)::BIGINT END AS referral_fee
    FROM firsts WHERE etype = 'polygon_lens_publication'
),
joined AS (
    SELECT c.*, p.pub_type, p.fee_type, p.amount_raw, p.currency, p.origin_addr, p.referral_fee
    FROM collects c JOIN pubs p ON c.root_pro_id = p.profile_id AND c.root_pub_id = p.pub_id
),
currencies AS (
    SELECT currency, decimals FROM (
        SELECT lower(f_currency) AS currency, i_decimals AS decimals,
               row_number() OVER (PARTITION BY lower(f_currency)
                                  ORDER BY i_timestamp DESC, src, kts, part, off) AS rn
        FROM firsts WHERE etype = 'polygon_lens_currency')
    WHERE rn = 1
),
treasury AS (
    SELECT i_block AS b, i_txIndex AS t, f_treasury AS addr, i_timestamp AS ts, src, kts, part, off
    FROM firsts WHERE etype = 'polygon_lens_treasury'
),
fees AS (
    SELECT i_block AS b, i_txIndex AS t, i_fee AS rate, i_timestamp AS ts, src, kts, part, off
    FROM firsts WHERE etype = 'polygon_lens_treasury_fee'
),
with_addr AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT j.*, tr.addr AS pform_addr,
               row_number() OVER (PARTITION BY j.hash, j.log_idx
                                  ORDER BY tr.ts DESC NULLS LAST, tr.src, tr.kts, tr.part, tr.off) AS rn
        FROM joined j LEFT JOIN treasury tr
          ON tr.b < j.blk_num OR (tr.b = j.blk_num AND tr.t <= j.idx))
    WHERE rn = 1
),
with_rate AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT w.*, fe.rate AS pform_rate,
               row_number() OVER (PARTITION BY w.hash, w.log_idx
                                  ORDER BY fe.ts DESC NULLS LAST, fe.src, fe.kts, fe.part, fe.off) AS rn
        FROM with_addr w LEFT JOIN fees fe
          ON fe.b < w.blk_num OR (fe.b = w.blk_num AND fe.t <= w.idx))
    WHERE rn = 1
),
priced AS (
    SELECT r.*, cu.decimals,
           CASE WHEN cu.decimals >= 0 THEN (r.amount_raw || 'e-' || cu.decimals)::DOUBLE END AS amount
    FROM with_rate r JOIN currencies cu ON cu.currency = r.currency
    WHERE r.pform_rate IS NOT NULL AND cu.decimals >= 0
      AND EXISTS (SELECT 1 FROM treasury)
),
split AS (
    SELECT *,
           (amount * pform_rate) / 10000.0 AS plt_amount,
           CASE WHEN recipient_type = 1 THEN (amount * referral_fee) / 10000.0 ELSE 0.0 END AS mirr_amount
    FROM priced
)
SELECT collector, pub_type, pro_id, pub_id, root_pro_id, root_pub_id, fee_type, recipient_type,
       blk_num, hash, log_idx, idx,
       CASE WHEN recipient_type = 1 THEN referral END AS mirr_addr,
       timestamp, amount, currency, referral_fee AS "referralFee", origin_addr, decimals,
       pform_addr, pform_rate, plt_amount, mirr_amount,
       (amount - plt_amount) - mirr_amount AS origin_amount
FROM split
