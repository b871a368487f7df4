-- The hours from `created_at` to `completed_at`, to two decimals.
SELECT round((epoch_us(completed_at) - epoch_us(created_at)) / 36000000) / 100
