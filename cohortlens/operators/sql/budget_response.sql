-- uses: order_fact, stage_channel_spend
SELECT acquisition_channel_id, scenario_id, spend_multiplier, base_spend, new_spend, base_margin, projected_margin,
       CASE WHEN base_spend <> 0 AND spend_multiplier <> 1.0
            THEN (projected_margin - base_margin) / (new_spend - base_spend) END AS marginal_return
FROM (
  SELECT b.acquisition_channel_id, s.scenario_id, s.spend_multiplier, b.base_spend,
         b.base_spend * s.spend_multiplier AS new_spend, b.base_margin,
         CASE WHEN b.base_spend <> 0
              THEN b.base_margin * pow((b.base_spend * s.spend_multiplier) / b.base_spend, 0.85::DOUBLE) END AS projected_margin
  FROM (
    SELECT f.acquisition_channel_id, CAST(f.margin AS DOUBLE) AS base_margin,
           CAST(coalesce(p.spend, 0) AS DOUBLE) AS base_spend
    FROM (SELECT acquisition_channel_id, sum(gross_contribution_margin) AS margin
          FROM order_fact WHERE acquisition_channel_id IS NOT NULL GROUP BY acquisition_channel_id) f
    LEFT JOIN (SELECT acquisition_channel_id, sum(marketing_spend) AS spend
               FROM stage_channel_spend GROUP BY acquisition_channel_id) p
      ON f.acquisition_channel_id = p.acquisition_channel_id
  ) b, budget_scenarios s
) r
