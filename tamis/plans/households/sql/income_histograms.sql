WITH extent AS (
    SELECT
        count(*) AS total,
        min(income) = max(income) AS constant,
        min(income) - if(constant, 0.5, 0) AS low,
        if(constant, 1, max(income) - min(income)) AS span,
        quantile_cont(income, 0.75) - quantile_cont(income, 0.25) AS iqr
    FROM known_incomes
),
rules AS (
    SELECT
        *,
        unnest(['fixed', 'sturges', 'fd']) AS bin_rule,
        unnest(if(constant, [1, 1, 1], [
            50,
            ceil(log2(greatest(total, 1)) + 1),
            if(iqr > 0, ceil(span / (2 * iqr / pow(total, 1 / 3))), 1)
        ]))::BIGINT AS n_bins
    FROM extent
),
binned AS (
    SELECT rules.*, least(floor((income - low) * n_bins / span), n_bins - 1)::BIGINT AS bin_no
    FROM known_incomes, rules
)
SELECT
    bin_rule,
    bin_no,
    n_bins,
    low + bin_no * span / n_bins AS lower_edge,
    low + (bin_no + 1) * span / n_bins AS upper_edge,
    count(*) AS n,
    n / (total * span / n_bins) AS density
FROM binned
GROUP BY bin_rule, bin_no, n_bins, low, span, total
