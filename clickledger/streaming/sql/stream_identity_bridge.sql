-- uses: identity_bridge
SELECT * FROM identity_bridge
