"""Ready-made jobs: each function takes a session and the folder holding the market tables,
and returns the job's result as a DataFrame. Jobs that write (quarantine, stores, sinks,
streaming checkpoints) do so under the session's shared checkpoint folder."""
