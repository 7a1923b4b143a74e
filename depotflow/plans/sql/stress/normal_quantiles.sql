-- The standard normal quantile z of each service level from 85 to 99 percent.
SELECT unnest(range(85, 100)) AS service_pct, unnest([
    1.0364333894937894, 1.080319340814956, 1.1263911290388005, 1.17498679206609,
    1.2265281200366105, 1.2815515655446008, 1.3407550336902165, 1.4050715603096327,
    1.4757910281791708, 1.5547735945968528, 1.6448536269514715, 1.7506860712521695,
    1.8807936081512504, 2.053748910631822, 2.3263478740408408
]::DOUBLE[]) AS z
