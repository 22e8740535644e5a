-- uses: session_channels
SELECT * FROM session_channels WHERE is_current
