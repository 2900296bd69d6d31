"""The retail model: silver cleaners, gold marts, reports, audits and layer jobs."""
