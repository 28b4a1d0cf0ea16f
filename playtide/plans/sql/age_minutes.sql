(sign(epoch_us(run_ts) - epoch_us(latest_ts))
    * ((abs(epoch_us(run_ts) - epoch_us(latest_ts)) + 3000000) // 6000000) / 10)
